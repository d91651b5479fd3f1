SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS reports,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 7 * 24 * 3600000000) AS late_reports,
  max(epoch_us(ingested_at) - epoch_us(observed_at)) / 3600000000.0 AS max_lag_hours,
  avg(epoch_us(ingested_at) - epoch_us(observed_at)) / 3600000000.0 AS mean_lag_hours
FROM observations GROUP BY 1
