-- Keys delivered more than once: weather by (site_id, ts), stored forecasts by (site_id, model, ts).
SELECT 'weather_hourly' AS table_name,
  site_id || '||' || strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS key_text,
  count(*) AS occurrences
FROM weather_hourly GROUP BY site_id, ts HAVING count(*) > 1
UNION ALL
SELECT 'forecasts' AS table_name,
  site_id || '|' || model || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S') AS key_text,
  count(*) AS occurrences
FROM forecasts GROUP BY site_id, model, ts HAVING count(*) > 1
