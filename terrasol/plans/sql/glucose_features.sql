-- Per reading: the last twelve glucose values (newest first, 0 where fewer), slope against the oldest,
-- the carried basal rate (1.0 before any) and time-of-day flags; identical consecutive re-reads count once.
WITH r AS (
  SELECT log_id, patient_id,
    CAST(try_strptime(time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS time,
    CAST(trim(raw_line, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) AS glucose,
    CAST(basal_rate AS DOUBLE) AS basal_rate
  FROM glucose_log
  WHERE regexp_full_match(trim(raw_line, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?')
), d AS (
  SELECT *, lag(time) OVER w AS prev_time, lag(glucose) OVER w AS prev_glucose
  FROM r WINDOW w AS (PARTITION BY patient_id ORDER BY time NULLS FIRST, log_id)
), k AS (
  SELECT log_id, patient_id, time, glucose, basal_rate FROM d
  WHERE NOT coalesce(prev_time = time AND prev_glucose = glucose, false)
)
SELECT log_id, patient_id, time,
  [glucose,
    coalesce(lag(glucose, 1) OVER w, 0.0),
    coalesce(lag(glucose, 2) OVER w, 0.0),
    coalesce(lag(glucose, 3) OVER w, 0.0),
    coalesce(lag(glucose, 4) OVER w, 0.0),
    coalesce(lag(glucose, 5) OVER w, 0.0),
    coalesce(lag(glucose, 6) OVER w, 0.0),
    coalesce(lag(glucose, 7) OVER w, 0.0),
    coalesce(lag(glucose, 8) OVER w, 0.0),
    coalesce(lag(glucose, 9) OVER w, 0.0),
    coalesce(lag(glucose, 10) OVER w, 0.0),
    coalesce(lag(glucose, 11) OVER w, 0.0)] AS window,
  (glucose - coalesce(lag(glucose, 11) OVER w, 0.0)) / 60.0 AS slope,
  coalesce(last_value(basal_rate IGNORE NULLS) OVER (PARTITION BY patient_id ORDER BY time NULLS FIRST, log_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1.0) AS basal,
  CASE WHEN hour(time) >= 5 AND hour(time) < 11 THEN 1 ELSE 0 END AS morning,
  CASE WHEN hour(time) >= 11 AND hour(time) < 17 THEN 1 ELSE 0 END AS afternoon,
  CASE WHEN hour(time) >= 17 AND hour(time) < 23 THEN 1 ELSE 0 END AS evening,
  CASE WHEN hour(time) >= 23 OR hour(time) < 5 THEN 1 ELSE 0 END AS night
FROM k WINDOW w AS (PARTITION BY patient_id ORDER BY time NULLS FIRST, log_id)
