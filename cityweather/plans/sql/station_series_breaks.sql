WITH
place_class AS (
  SELECT place_id, city, lat, lng, admin, population, population_proper,
         COALESCE(population_proper > 50000
                  OR (population_proper BETWEEN 2500 AND 50000 AND population_proper = population), FALSE) AS urban
  FROM (SELECT place_id, city, lat, lng, admin,
               CASE WHEN regexp_matches(regexp_replace(population, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(population, '^\s+|\s+$', '', 'g') AS BIGINT) END AS population,
               CASE WHEN regexp_matches(regexp_replace(population_proper, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(population_proper, '^\s+|\s+$', '', 'g') AS BIGINT) END AS population_proper
        FROM places) AS t
),
place_cell AS (
  SELECT *, CAST(round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38,20)), 1) * 10 AS INTEGER) AS cy, CAST(round(CAST(CAST(lng AS VARCHAR) AS DECIMAL(38,20)), 1) * 10 AS INTEGER) AS cx
  FROM place_class WHERE lat IS NOT NULL AND lng IS NOT NULL
),
reading AS (
  SELECT report_id, climate_id, lat AS latitude, lng AS longitude,
         CASE WHEN regexp_matches(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$') THEN TRY_CAST(regexp_extract(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 1) || '-' || lpad(regexp_extract(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 3), 2, '0') AS DATE) END AS date,
         CASE WHEN regexp_matches(regexp_replace(min_temperature, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(min_temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS min_temp,
         CASE WHEN regexp_matches(regexp_replace(max_temperature, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(max_temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS max_temp,
         CASE WHEN regexp_matches(regexp_replace(mean_temperature, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(mean_temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS mean_temperature,
         CASE WHEN regexp_matches(regexp_replace(total_snow, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(total_snow, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS snow,
         CASE WHEN regexp_matches(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS precipitation,
         CASE WHEN regexp_matches(regexp_replace(snow_on_ground, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(snow_on_ground, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS snow_on_ground,
         CASE WHEN regexp_matches(regexp_replace(rel_humidity, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(rel_humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS humidity,
         CASE WHEN regexp_matches(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind,
         CASE WHEN regexp_matches(regexp_replace(speed_max_gust, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(speed_max_gust, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS gust,
         province_code, observed_at, ingested_at, revision, local_date, total_snow,
         row_number() OVER () AS rid
  FROM observations
),
reading_cell AS (
  SELECT *, CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38,20)), 1) * 10 AS INTEGER) AS cy, CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38,20)), 1) * 10 AS INTEGER) AS cx
  FROM reading WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
, site AS (
  SELECT climate_id, latitude, longitude, date, cy, cx, AVG(mean_temperature) AS temperature
  FROM reading_cell WHERE date IS NOT NULL AND mean_temperature IS NOT NULL GROUP BY climate_id, latitude, longitude, date, cy, cx
),
neighbour_check AS (
  SELECT a.climate_id, a.latitude, a.longitude, a.date, MIN(a.temperature) AS temperature, COUNT(*) AS neighbours,
         AVG(b.temperature) AS neighbour_mean, MIN(a.temperature) - AVG(b.temperature) AS deviation
  FROM site a JOIN site b ON a.date = b.date AND a.climate_id <> b.climate_id AND abs(a.cy - b.cy) <= 1 AND abs(a.cx - b.cx) <= 1
  GROUP BY a.climate_id, a.latitude, a.longitude, a.date
),
series AS (SELECT climate_id, date, AVG(deviation) AS value FROM neighbour_check GROUP BY climate_id, date),
whole AS (SELECT climate_id, COUNT(*) AS days, AVG(value) AS m, stddev_pop(value) AS s FROM series GROUP BY climate_id HAVING MAX(value) - MIN(value) > 1e-9),
split AS (
  SELECT x.climate_id, x.date, COUNT(*) FILTER (y.date < x.date) AS k, AVG(y.value) FILTER (y.date < x.date) AS a, AVG(y.value) FILTER (y.date >= x.date) AS b
  FROM series x JOIN series y USING (climate_id) GROUP BY x.climate_id, x.date
),
strength AS (
  SELECT climate_id, days, date, k * ((a - m) / s) ** 2 + (days - k) * ((b - m) / s) ** 2 AS t, b - a AS shift
  FROM split JOIN whole USING (climate_id) WHERE k > 0
)
SELECT climate_id, days, date AS break_date, t AS strength, shift
FROM (SELECT *, MAX(t) OVER (PARTITION BY climate_id) AS most FROM strength)
WHERE t >= most * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY climate_id ORDER BY date) = 1
