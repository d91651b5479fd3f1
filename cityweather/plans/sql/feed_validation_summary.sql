SELECT column_name, kind, count(*) AS count FROM (
SELECT 'local_date' AS column_name, CASE WHEN local_date IS NULL THEN 'null' WHEN regexp_replace(local_date, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
  WHEN local_date IN ('M', 'T', '<31') THEN 'code' WHEN (CASE WHEN regexp_matches(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$') THEN TRY_CAST(regexp_extract(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 1) || '-' || lpad(regexp_extract(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 3), 2, '0') AS DATE) END) IS NOT NULL AND regexp_replace(local_date, '^\s+|\s+$', '', 'g') <> local_date THEN 'padded'
  WHEN (CASE WHEN regexp_matches(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$') THEN TRY_CAST(regexp_extract(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 1) || '-' || lpad(regexp_extract(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(local_date, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 3), 2, '0') AS DATE) END) IS NULL THEN 'unparsed' END AS kind FROM observations
UNION ALL
SELECT 'mean_temperature' AS column_name, CASE WHEN mean_temperature IS NULL THEN 'null' WHEN regexp_replace(mean_temperature, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
  WHEN mean_temperature IN ('M', 'T', '<31') THEN 'code' WHEN (CASE WHEN regexp_matches(regexp_replace(mean_temperature, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(mean_temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL AND regexp_replace(mean_temperature, '^\s+|\s+$', '', 'g') <> mean_temperature THEN 'padded'
  WHEN (CASE WHEN regexp_matches(regexp_replace(mean_temperature, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(mean_temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'unparsed' END AS kind FROM observations
UNION ALL
SELECT 'min_temperature' AS column_name, CASE WHEN min_temperature IS NULL THEN 'null' WHEN regexp_replace(min_temperature, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
  WHEN min_temperature IN ('M', 'T', '<31') THEN 'code' WHEN (CASE WHEN regexp_matches(regexp_replace(min_temperature, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(min_temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL AND regexp_replace(min_temperature, '^\s+|\s+$', '', 'g') <> min_temperature THEN 'padded'
  WHEN (CASE WHEN regexp_matches(regexp_replace(min_temperature, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(min_temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'unparsed' END AS kind FROM observations
UNION ALL
SELECT 'max_temperature' AS column_name, CASE WHEN max_temperature IS NULL THEN 'null' WHEN regexp_replace(max_temperature, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
  WHEN max_temperature IN ('M', 'T', '<31') THEN 'code' WHEN (CASE WHEN regexp_matches(regexp_replace(max_temperature, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(max_temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL AND regexp_replace(max_temperature, '^\s+|\s+$', '', 'g') <> max_temperature THEN 'padded'
  WHEN (CASE WHEN regexp_matches(regexp_replace(max_temperature, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(max_temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'unparsed' END AS kind FROM observations
UNION ALL
SELECT 'total_snow' AS column_name, CASE WHEN total_snow IS NULL THEN 'null' WHEN regexp_replace(total_snow, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
  WHEN total_snow IN ('M', 'T', '<31') THEN 'code' WHEN (CASE WHEN regexp_matches(regexp_replace(total_snow, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(total_snow, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL AND regexp_replace(total_snow, '^\s+|\s+$', '', 'g') <> total_snow THEN 'padded'
  WHEN (CASE WHEN regexp_matches(regexp_replace(total_snow, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(total_snow, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'unparsed' END AS kind FROM observations
UNION ALL
SELECT 'total_precipitation' AS column_name, CASE WHEN total_precipitation IS NULL THEN 'null' WHEN regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
  WHEN total_precipitation IN ('M', 'T', '<31') THEN 'code' WHEN (CASE WHEN regexp_matches(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL AND regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g') <> total_precipitation THEN 'padded'
  WHEN (CASE WHEN regexp_matches(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'unparsed' END AS kind FROM observations
UNION ALL
SELECT 'snow_on_ground' AS column_name, CASE WHEN snow_on_ground IS NULL THEN 'null' WHEN regexp_replace(snow_on_ground, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
  WHEN snow_on_ground IN ('M', 'T', '<31') THEN 'code' WHEN (CASE WHEN regexp_matches(regexp_replace(snow_on_ground, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(snow_on_ground, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL AND regexp_replace(snow_on_ground, '^\s+|\s+$', '', 'g') <> snow_on_ground THEN 'padded'
  WHEN (CASE WHEN regexp_matches(regexp_replace(snow_on_ground, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(snow_on_ground, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'unparsed' END AS kind FROM observations
UNION ALL
SELECT 'rel_humidity' AS column_name, CASE WHEN rel_humidity IS NULL THEN 'null' WHEN regexp_replace(rel_humidity, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
  WHEN rel_humidity IN ('M', 'T', '<31') THEN 'code' WHEN (CASE WHEN regexp_matches(regexp_replace(rel_humidity, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(rel_humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL AND regexp_replace(rel_humidity, '^\s+|\s+$', '', 'g') <> rel_humidity THEN 'padded'
  WHEN (CASE WHEN regexp_matches(regexp_replace(rel_humidity, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(rel_humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'unparsed' END AS kind FROM observations
UNION ALL
SELECT 'wind_speed' AS column_name, CASE WHEN wind_speed IS NULL THEN 'null' WHEN regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
  WHEN wind_speed IN ('M', 'T', '<31') THEN 'code' WHEN (CASE WHEN regexp_matches(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL AND regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') <> wind_speed THEN 'padded'
  WHEN (CASE WHEN regexp_matches(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'unparsed' END AS kind FROM observations
UNION ALL
SELECT 'speed_max_gust' AS column_name, CASE WHEN speed_max_gust IS NULL THEN 'null' WHEN regexp_replace(speed_max_gust, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
  WHEN speed_max_gust IN ('M', 'T', '<31') THEN 'code' WHEN (CASE WHEN regexp_matches(regexp_replace(speed_max_gust, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(speed_max_gust, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NOT NULL AND regexp_replace(speed_max_gust, '^\s+|\s+$', '', 'g') <> speed_max_gust THEN 'padded'
  WHEN (CASE WHEN regexp_matches(regexp_replace(speed_max_gust, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(regexp_replace(speed_max_gust, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'unparsed' END AS kind FROM observations
) WHERE kind IS NOT NULL GROUP BY 1, 2
