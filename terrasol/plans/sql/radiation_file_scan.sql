-- Reliable satellite rows on the solar clock (end of period); the first file name wins per site and hour.
SELECT site_id, ts, ghi_cams, dhi_cams, dni_cams, bhi_cams, clear_sky_ghi_cams, clear_sky_dni_cams, clear_sky_dhi_cams, toa_irradiance FROM (
  SELECT site_id, ts, ghi_cams, dhi_cams, dni_cams, bhi_cams, clear_sky_ghi_cams, clear_sky_dni_cams, clear_sky_dhi_cams, toa_irradiance,
    row_number() OVER (PARTITION BY site_id, ts ORDER BY source_file) AS rn
  FROM (
    SELECT site_id, source_file,
      TRY_CAST(replace(regexp_extract(observation_period, '[^/]*$'), 'T', ' ') AS TIMESTAMP) AS ts,
      CASE WHEN isnan(ghi) THEN NULL ELSE ghi END AS ghi_cams,
      CASE WHEN isnan(dhi) THEN NULL ELSE dhi END AS dhi_cams,
      CASE WHEN isnan(bni) THEN NULL ELSE bni END AS dni_cams,
      CASE WHEN isnan(bhi) THEN NULL ELSE bhi END AS bhi_cams,
      CASE WHEN isnan(clear_sky_ghi) THEN NULL ELSE clear_sky_ghi END AS clear_sky_ghi_cams,
      CASE WHEN isnan(clear_sky_bni) THEN NULL ELSE clear_sky_bni END AS clear_sky_dni_cams,
      CASE WHEN isnan(clear_sky_dhi) THEN NULL ELSE clear_sky_dhi END AS clear_sky_dhi_cams,
      CASE WHEN isnan(toa) THEN NULL ELSE toa END AS toa_irradiance
    FROM radiation_raw
    WHERE reliability >= 0.8 AND NOT isnan(reliability)
  )
  WHERE ts IS NOT NULL
) WHERE rn = 1
