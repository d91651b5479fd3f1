WITH
reading AS (
  SELECT climate_id, mean_temperature_flag AS flag,
         CASE WHEN regexp_matches(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$') THEN TRY_CAST(regexp_extract(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 1) || '-' || lpad(regexp_extract(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 3), 2, '0') AS DATE) END AS date
  FROM observations
)
SELECT climate_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS readings,
       count(*) FILTER (WHERE flag = 'E') AS estimated, count(*) FILTER (WHERE flag = 'M') AS missing,
       count(*) FILTER (WHERE flag IN ('E', 'M')) / count(*) AS flagged_share
FROM reading WHERE date IS NOT NULL GROUP BY 1, 2
