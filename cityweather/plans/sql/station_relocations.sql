SELECT climate_id, lat AS latitude, lng AS longitude, min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(*) AS reports
FROM observations WHERE lat IS NOT NULL AND lng IS NOT NULL AND climate_id IN (
  SELECT climate_id FROM (SELECT DISTINCT climate_id, lat, lng FROM observations WHERE lat IS NOT NULL AND lng IS NOT NULL) GROUP BY 1 HAVING count(*) > 1)
GROUP BY 1, 2, 3
