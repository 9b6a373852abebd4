-- Chronological 70/15/15 split of each plant site's hourly series by row position.
WITH w AS (
  SELECT DISTINCT site_id, ts FROM weather_hourly
  WHERE site_id IN (SELECT site_id FROM sites WHERE panels IS NOT NULL)
), p AS (
  SELECT site_id, ts, row_number() OVER (PARTITION BY site_id ORDER BY ts) - 1 AS pos,
    count(*) OVER (PARTITION BY site_id) AS n
  FROM w
)
SELECT site_id, ts,
  CASE WHEN pos < floor(n * 0.7) THEN 'train' WHEN pos < floor(n * 0.85) THEN 'validation' ELSE 'test' END AS split
FROM p
