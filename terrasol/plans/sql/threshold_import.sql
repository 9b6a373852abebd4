-- Crop thresholds keyed by trimmed, case-sensitive name; NULL measures read as 0; the largest row_no wins.
SELECT crop_name, t_max_c, t_min_c, t_optimum_c, rainfall_mm, altitude_m_msl FROM (
  SELECT trim(crop_name, ' ' || chr(9) || chr(10) || chr(13)) AS crop_name, coalesce(t_max_c, 0.0) AS t_max_c, coalesce(t_min_c, 0.0) AS t_min_c, coalesce(t_optimum_c, 0.0) AS t_optimum_c, coalesce(rainfall_mm, 0.0) AS rainfall_mm, coalesce(altitude_m_msl, 0.0) AS altitude_m_msl,
    row_number() OVER (PARTITION BY trim(crop_name, ' ' || chr(9) || chr(10) || chr(13)) ORDER BY row_no DESC) AS rn
  FROM crop_thresholds
  WHERE trim(crop_name, ' ' || chr(9) || chr(10) || chr(13)) <> ''
) WHERE rn = 1
