-- Serving-time air quality: fixed fill, then upper cap, for sites that delivered any air quality.
WITH w AS (
SELECT site_id, ts,
  max({'f': fetched_at, 'present': temperature_2m IS NOT NULL, 'v': temperature_2m}).v AS temperature_2m,
  max({'f': fetched_at, 'present': relative_humidity_2m IS NOT NULL, 'v': relative_humidity_2m}).v AS relative_humidity_2m,
  max({'f': fetched_at, 'present': dewpoint_2m IS NOT NULL, 'v': dewpoint_2m}).v AS dewpoint_2m,
  max({'f': fetched_at, 'present': wind_speed_10m IS NOT NULL, 'v': wind_speed_10m}).v AS wind_speed_10m,
  max({'f': fetched_at, 'present': wind_direction_10m IS NOT NULL, 'v': wind_direction_10m}).v AS wind_direction_10m,
  max({'f': fetched_at, 'present': surface_pressure IS NOT NULL, 'v': surface_pressure}).v AS surface_pressure,
  max({'f': fetched_at, 'present': cloud_cover IS NOT NULL, 'v': cloud_cover}).v AS cloud_cover,
  max({'f': fetched_at, 'present': cloud_cover_low IS NOT NULL, 'v': cloud_cover_low}).v AS cloud_cover_low,
  max({'f': fetched_at, 'present': cloud_cover_mid IS NOT NULL, 'v': cloud_cover_mid}).v AS cloud_cover_mid,
  max({'f': fetched_at, 'present': cloud_cover_high IS NOT NULL, 'v': cloud_cover_high}).v AS cloud_cover_high,
  max({'f': fetched_at, 'present': total_column_integrated_water_vapour IS NOT NULL, 'v': total_column_integrated_water_vapour}).v AS total_column_integrated_water_vapour,
  max({'f': fetched_at, 'present': precipitation IS NOT NULL, 'v': precipitation}).v AS precipitation,
  max({'f': fetched_at, 'present': ghi_openmeteo IS NOT NULL, 'v': ghi_openmeteo}).v AS ghi_openmeteo,
  max({'f': fetched_at, 'present': dni_openmeteo IS NOT NULL, 'v': dni_openmeteo}).v AS dni_openmeteo,
  max({'f': fetched_at, 'present': dhi_openmeteo IS NOT NULL, 'v': dhi_openmeteo}).v AS dhi_openmeteo,
  max({'f': fetched_at, 'present': sunshine_duration IS NOT NULL, 'v': sunshine_duration}).v AS sunshine_duration,
  max({'f': fetched_at, 'present': is_day IS NOT NULL, 'v': is_day}).v AS is_day,
  max({'f': fetched_at, 'present': aerosol_optical_depth IS NOT NULL, 'v': aerosol_optical_depth}).v AS aerosol_optical_depth,
  max({'f': fetched_at, 'present': dust IS NOT NULL, 'v': dust}).v AS dust,
  max({'f': fetched_at, 'present': pm10 IS NOT NULL, 'v': pm10}).v AS pm10,
  max({'f': fetched_at, 'present': pm2_5 IS NOT NULL, 'v': pm2_5}).v AS pm2_5,
  max({'f': fetched_at, 'present': uv_index IS NOT NULL, 'v': uv_index}).v AS uv_index
FROM (
  SELECT site_id, ts, fetched_at,
      CASE WHEN isnan(temperature_2m) OR temperature_2m = -999 THEN NULL ELSE temperature_2m END AS temperature_2m,
      CASE WHEN isnan(relative_humidity_2m) OR relative_humidity_2m = -999 THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m,
      CASE WHEN isnan(dewpoint_2m) OR dewpoint_2m = -999 THEN NULL ELSE dewpoint_2m END AS dewpoint_2m,
      CASE WHEN isnan(wind_speed_10m) OR wind_speed_10m = -999 THEN NULL ELSE wind_speed_10m END AS wind_speed_10m,
      CASE WHEN isnan(wind_direction_10m) OR wind_direction_10m = -999 THEN NULL ELSE wind_direction_10m END AS wind_direction_10m,
      CASE WHEN isnan(surface_pressure) OR surface_pressure = -999 THEN NULL ELSE surface_pressure END AS surface_pressure,
      CASE WHEN isnan(cloud_cover) OR cloud_cover = -999 THEN NULL ELSE cloud_cover END AS cloud_cover,
      CASE WHEN isnan(cloud_cover_low) OR cloud_cover_low = -999 THEN NULL ELSE cloud_cover_low END AS cloud_cover_low,
      CASE WHEN isnan(cloud_cover_mid) OR cloud_cover_mid = -999 THEN NULL ELSE cloud_cover_mid END AS cloud_cover_mid,
      CASE WHEN isnan(cloud_cover_high) OR cloud_cover_high = -999 THEN NULL ELSE cloud_cover_high END AS cloud_cover_high,
      CASE WHEN isnan(total_column_integrated_water_vapour) OR total_column_integrated_water_vapour = -999 THEN NULL ELSE total_column_integrated_water_vapour END AS total_column_integrated_water_vapour,
      CASE WHEN isnan(precipitation) OR precipitation = -999 THEN NULL ELSE precipitation END AS precipitation,
      CASE WHEN isnan(ghi_openmeteo) OR ghi_openmeteo = -999 THEN NULL ELSE ghi_openmeteo END AS ghi_openmeteo,
      CASE WHEN isnan(dni_openmeteo) OR dni_openmeteo = -999 THEN NULL ELSE dni_openmeteo END AS dni_openmeteo,
      CASE WHEN isnan(dhi_openmeteo) OR dhi_openmeteo = -999 THEN NULL ELSE dhi_openmeteo END AS dhi_openmeteo,
      CASE WHEN isnan(sunshine_duration) OR sunshine_duration = -999 THEN NULL ELSE sunshine_duration END AS sunshine_duration,
      is_day,
      CASE WHEN isnan(aerosol_optical_depth) OR aerosol_optical_depth = -999 THEN NULL ELSE aerosol_optical_depth END AS aerosol_optical_depth,
      CASE WHEN isnan(dust) OR dust = -999 THEN NULL ELSE dust END AS dust,
      CASE WHEN isnan(pm10) OR pm10 = -999 THEN NULL ELSE pm10 END AS pm10,
      CASE WHEN isnan(pm2_5) OR pm2_5 = -999 THEN NULL ELSE pm2_5 END AS pm2_5,
      CASE WHEN isnan(uv_index) OR uv_index = -999 THEN NULL ELSE uv_index END AS uv_index
  FROM weather_hourly
)
GROUP BY site_id, ts
), d AS (
  SELECT site_id, bool_or(aerosol_optical_depth IS NOT NULL OR dust IS NOT NULL OR pm10 IS NOT NULL OR pm2_5 IS NOT NULL OR uv_index IS NOT NULL) AS delivered FROM w GROUP BY site_id
)
SELECT w.site_id, w.ts,
  CASE WHEN d.delivered THEN least(coalesce(w.aerosol_optical_depth, 0.31), 0.4) ELSE w.aerosol_optical_depth END AS aerosol_optical_depth,
  CASE WHEN d.delivered THEN least(coalesce(w.dust, 3.32), 5.0) ELSE w.dust END AS dust,
  CASE WHEN d.delivered THEN least(coalesce(w.pm10, 20.0), 25.0) ELSE w.pm10 END AS pm10,
  CASE WHEN d.delivered THEN least(coalesce(w.pm2_5, 20.48), 25.0) ELSE w.pm2_5 END AS pm2_5,
  CASE WHEN d.delivered THEN coalesce(w.uv_index, 0.0) ELSE w.uv_index END AS uv_index
FROM w JOIN d USING (site_id)
