-- Monitor lines that are a plain decimal number after trimming white space, with their parsed local time.
SELECT log_id, patient_id,
  CAST(try_strptime(time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS time,
  CAST(trim(raw_line, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) AS glucose,
  CAST(basal_rate AS DOUBLE) AS basal_rate
FROM glucose_log
WHERE regexp_full_match(trim(raw_line, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?')
