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
)
SELECT place_id, city, population, population_proper, urban FROM place_class
