SELECT report_id, min(climate_id) AS climate_id, count(*) AS copies FROM observations GROUP BY 1 HAVING count(*) > 1
