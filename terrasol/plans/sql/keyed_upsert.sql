-- Latest stored forecast per site, model and hour: latest run_at wins, ties to the larger forecast_id.
SELECT site_id, model, ts, value, run_at, forecast_id FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, model, ts ORDER BY run_at DESC, forecast_id DESC) AS rn
  FROM forecasts
) WHERE rn = 1
