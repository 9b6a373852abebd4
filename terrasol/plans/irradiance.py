"""Irradiance dataset jobs: clean sources, align them on the solar clock, enrich and report.

The flow for every site at once: delivered weather -> one row per site and hour
-> site clocks -> air-quality climatology -> aligned with reliable satellite
radiation on the rounded solar hour -> sun position and clear sky -> calendar,
lag, rolling, physics and interaction features.  Everything is one lazy plan;
only the dataset sink writes.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasol.operators import features as feat
from terrasol.operators.align import align_sources, attach_sites, choose_radiation_source
from terrasol.operators.dims import broadcast_small
from terrasol.operators.clocks import add_site_clocks, utc_from_solar
from terrasol.operators.geometry import add_clear_sky, add_clearness, add_solar_geometry
from terrasol.operators.impute import climatology_impute
from terrasol.operators.quality import collection_status, dataset_quality, null_profile
from terrasol.operators.sequences import SAMPLE_FEATURES, sequence_windows
from terrasol.operators.splits import DEFAULT_EMBARGO_ROWS, embargo_split, fraction_split
from terrasol.plans.common import open_tables, write_and_reload
from terrasol.session import path_exists
from terrasol.sources.payloads import scan_radiation_payloads
from terrasol.sources.radiation import RADIATION_COLUMNS, clean_radiation
from terrasol.sources.weather import AIR_QUALITY_MEASURES, CLEAN_COLUMNS, WEATHER_MEASURES, clean_weather
from terrasol.tables import SiteTables, Tables

log = logging.getLogger(__name__)

# Chronological cuts (solar clock, midnight) used for these tables' 2023-2024 span.
DEFAULT_CUT1 = dt.datetime(2023, 9, 30)
DEFAULT_CUT2 = dt.datetime(2024, 3, 31)
TARGET = "ghi_cams"
SITE_GEOMETRY_COLUMNS = ("lat", "lon", "altitude", "linke_turbidity")

# Columns never offered as features: target and other satellite values, keys, clocks and metadata.
DEFAULT_EXCLUDED = [
    "site_id",
    "ts",
    "weather_ts",
    "ts_solar",
    "ts_local",
    "ghi_cams",
    "dhi_cams",
    "dni_cams",
    "bhi_cams",
    "clear_sky_ghi_cams",
    "clear_sky_dni_cams",
    "clear_sky_dhi_cams",
    "toa_irradiance",
    "csi",
    "aerosol_data_real",
    "radiation_source",
    "split",
]
PHYSICS_SET = ["beam_fraction", "diffuse_fraction", "poa_proxy", "air_mass", "turbidity_proxy", "kt_delta_1h", "cloud_delta_1h"]
INTERACTION_SET = [*feat.INTERACTION_COLUMNS, "temp_anomaly"]
SEASON_SET = ["season", "is_monsoon", "is_ne_monsoon", "doy_sin", "doy_cos"]
FEATURE_SET_NAMES = ["base", "+lags", "+rolling", "+physics", "+interactions", "+season"]


# ---------------------------------------------------------------- building blocks


def weather_rows(t: Tables) -> DataFrame:
    return clean_weather(t.weather_hourly)


def weather_with_clocks(t: Tables, keep: tuple[str, ...] = ()) -> DataFrame:
    return add_site_clocks(weather_rows(t), t.sites, keep=keep)


def radiation_rows(t: Tables) -> DataFrame:
    return clean_radiation(t.radiation_raw)


def written_weather(t: Tables) -> DataFrame:
    """Clean weather with site clocks, written once to the shared folder and read back.

    The dataset plan uses this table in several branches (climatology means, monthly
    departures, rain counters, the weather and air-quality sides of the alignment);
    reading the written copy keeps them from each repeating the raw scan and the
    two-stage deduplication, and cuts the lineage for retries.
    """
    return write_and_reload(t.spark, weather_with_clocks(t), "weather_solar")


def site_radiation(t: Tables, payloads: DataFrame) -> DataFrame:
    """Hourly radiation of every site from one source each: satellite files, else the fallback's landed payloads."""
    satellite = radiation_rows(t)
    source = choose_radiation_source(t.sites, satellite).select("site_id", "radiation_source")
    both = satellite.withColumn("radiation_source", F.lit("primary")).unionByName(
        scan_radiation_payloads(payloads).withColumn("radiation_source", F.lit("fallback"))
    )
    return both.join(broadcast_small(source), ["site_id", "radiation_source"], "left_semi")


def aligned_rows(t: Tables, impute: bool, radiation: DataFrame | None = None, store: bool = True) -> DataFrame:
    """Radiation joined to (optionally imputed) weather on the rounded solar hour; ``weather_ts`` kept.

    Without ``radiation`` only satellite rows take part.  ``store`` is off where only the columns matter.
    """
    wx = written_weather(t) if impute and store else weather_with_clocks(t)
    extra = []
    if impute:
        wx = climatology_impute(wx)
        wx = feat.add_days_since_rain(wx)
        wx = feat.add_group_departure(wx, "temperature_2m", "ts_solar", "temp_anomaly")
        extra = ["aerosol_data_real", "days_since_rain", "temp_anomaly"]
    cols = [*WEATHER_MEASURES, "is_day", *AIR_QUALITY_MEASURES, *extra]
    return align_sources(radiation_rows(t) if radiation is None else radiation, wx, cols)


def with_geometry(aligned: DataFrame, sites: DataFrame) -> DataFrame:
    """Sun position at the row's instant (solar hour minus lon/15 h), clear sky and clearness."""
    out = attach_sites(aligned, sites, *SITE_GEOMETRY_COLUMNS)
    out = out.withColumn("_ts_utc", utc_from_solar("ts", "lon"))
    out = add_solar_geometry(out, "_ts_utc")
    out = add_clear_sky(out, "_ts_utc").drop("_ts_utc")
    return add_clearness(out)


def site_frame(t: Tables, radiation: DataFrame | None = None, store: bool = True) -> DataFrame:
    """The full hourly training frame of every site (all hours; no daytime filter yet)."""
    out = with_geometry(aligned_rows(t, True, radiation, store), t.sites)
    out = feat.add_calendar_features(out, "ts")
    out = feat.add_lag_and_rolling_features(out)
    out = feat.add_physics_features(out)
    out = feat.add_interaction_features(out)
    return out.drop(*SITE_GEOMETRY_COLUMNS)


def feature_sets(columns: list[str], excluded: list[str] | None = None) -> dict[str, list[str]]:
    """Six cumulative candidate feature sets drawn from a dataset's columns."""
    excluded = DEFAULT_EXCLUDED if excluded is None else excluded
    usable = [c for c in columns if c not in excluded]
    lags = [c for c in usable if "lag" in c]
    rolls = [c for c in usable if c not in lags and ("roll" in c or "sum" in c)]
    phys = [c for c in PHYSICS_SET if c in usable]
    inter = [c for c in INTERACTION_SET if c in usable]
    season = [c for c in SEASON_SET if c in usable]
    special = set(lags + rolls + phys + inter + season)
    base = [c for c in usable if c not in special]
    groups = [base, lags, rolls, phys, inter, season]
    sets, acc = {}, []
    for name, group in zip(FEATURE_SET_NAMES, groups):
        acc = acc + group
        sets[name] = list(acc)
    return sets


def daytime_rows(t: Tables) -> DataFrame:
    """Daytime rows of the site frame; filtered after all lags and windows are computed."""
    return site_frame(t).filter(F.col("is_day_pvlib") == 1)


def usable_rows(rows: DataFrame, features: list[str], target: str = TARGET, cut1=DEFAULT_CUT1, cut2=DEFAULT_CUT2, embargo=DEFAULT_EMBARGO_ROWS) -> DataFrame:
    """Rows with no NULL in the features or the target, with their split; it is NULL for rows in an embargo.

    The embargo counts rows that a model could use, so incomplete rows are left out first.
    """
    return embargo_split(rows.dropna(subset=[*features, target]), cut1, cut2, embargo, keep_embargoed=True)


def training_frame(t: Tables, features: list[str] | None = None, target: str = TARGET, **split_args) -> tuple[DataFrame, list[str]]:
    """Complete daytime rows with the chosen features, the target and the split."""
    rows = daytime_rows(t)
    if features is None:
        features = feature_sets(rows.columns)["+season"]
    return usable_rows(rows, features, target, **split_args).select("site_id", "ts", target, "split", *features), features


# ---------------------------------------------------------------- jobs


def weather_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean delivered weather and write it partitioned by site; returns the written table."""
    t = open_tables(spark, base)
    return write_and_reload(spark, weather_rows(t), "weather_clean", partition_by="site_id").select(*CLEAN_COLUMNS)


def radiation_file_scan_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    return radiation_rows(t).select(*RADIATION_COLUMNS)


def site_clocks_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    return weather_with_clocks(t).select("site_id", "ts", "ts_solar", "ts_local")


ALIGN_COLUMNS = [
    "site_id",
    "ts",
    "ghi_cams",
    "dhi_cams",
    "dni_cams",
    "clear_sky_ghi_cams",
    "temperature_2m",
    "relative_humidity_2m",
    "cloud_cover",
    "precipitation",
    "ghi_openmeteo",
    *AIR_QUALITY_MEASURES,
]


def align_sources_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    return aligned_rows(t, impute=False).select(*ALIGN_COLUMNS)


def radiation_source_choice_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    return choose_radiation_source(t.sites, radiation_rows(t))


def climatology_impute_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    out = climatology_impute(weather_with_clocks(t))
    return out.select("site_id", "ts", *AIR_QUALITY_MEASURES, "aerosol_data_real")


def solar_geometry_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    out = add_solar_geometry(attach_sites(weather_rows(t), t.sites, "lat", "lon"), "ts")
    return out.select("site_id", "ts", "zenith", "apparent_zenith", "azimuth", "elevation", "cos_zenith", "is_day_pvlib")


def clear_sky_indices_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    out = with_geometry(aligned_rows(t, impute=False), t.sites)
    return out.select("site_id", "ts", "clear_ghi", "clear_dni", "clear_dhi", "kt", "csi", "ghi_clear_weighted")


def unfinished_sites(t: Tables, path: str) -> Tables:
    """The tables with the rows of those sites only that have no rows in the table at ``path`` yet."""
    sites = t.sites.select("site_id").distinct()
    if path_exists(t.spark, path):
        finished = t.spark.read.schema("site_id string").parquet(path).distinct()
        sites = sites.join(broadcast_small(finished), "site_id", "left_anti")
    return SiteTables(t.spark, t.base, broadcast_small(write_and_reload(t.spark, sites, "unfinished_sites")))


def write_new_sites(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Add the sites of ``rows`` that the table at ``path`` lacks, one folder each; finished sites stay as they are."""
    columns = [c for c in rows.columns if c != "site_id"]
    if path_exists(spark, path):
        finished = spark.read.schema(rows.schema).parquet(path).select("site_id").distinct()
        rows = rows.join(broadcast_small(finished), "site_id", "left_anti")
    rows.repartition("site_id").write.mode("append").partitionBy("site_id").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select("site_id", *columns)


def site_radiation_series(spark: SparkSession, base: str, payloads: DataFrame, path: str) -> DataFrame:
    """The stored radiation series of every site, after adding sites that are not finished yet.

    Sites for which neither source has radiation are listed in a table beside it and logged.
    """
    t = open_tables(spark, base)
    new = unfinished_sites(t, f"{path}/series")
    series = write_new_sites(spark, site_radiation(new, payloads.join(new.site_ids, "site_id", "left_semi")), f"{path}/series")
    failed = t.sites.select("site_id").join(series.select("site_id").distinct(), "site_id", "left_anti")
    failed = write_and_reload(spark, failed, "sites_without_radiation")
    log.warning("%d sites have no radiation", failed.count())
    return series.select("site_id", "ts", "radiation_source", *RADIATION_COLUMNS[2:])


def site_datasets(spark: SparkSession, base: str, payloads: DataFrame, path: str) -> DataFrame:
    """The stored hourly dataset of every site, after adding sites that are not finished yet."""
    new = unfinished_sites(open_tables(spark, base), path)
    radiation = site_radiation(new, payloads.join(new.site_ids, "site_id", "left_semi"))
    return write_new_sites(spark, site_frame(new, radiation), path)


def dataset_quality_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    frame = with_geometry(aligned_rows(t, impute=True), t.sites)
    return dataset_quality(frame)


def null_profile_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    return null_profile(weather_rows(t), [*WEATHER_MEASURES, *AIR_QUALITY_MEASURES])


def collection_status_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    return collection_status(t.sites, aligned_rows(t, impute=False), choose_radiation_source(t.sites, radiation_rows(t)))


def calendar_features_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    out = feat.add_calendar_features(weather_with_clocks(t), "ts_solar")
    return out.select("site_id", "ts", *feat.CALENDAR_COLUMNS)


def lag_features_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    return site_frame(t).select("site_id", "ts", *feat.LAG_COLUMNS)


def rolling_features_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    return site_frame(t).select("site_id", "ts", *feat.ROLL_COLUMNS)


def days_since_rain_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    return feat.add_days_since_rain(weather_rows(t)).select("site_id", "ts", "days_since_rain")


def group_departure_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    out = feat.add_group_departure(weather_with_clocks(t), "temperature_2m", "ts_solar", "temp_anomaly")
    return out.select("site_id", "ts", "temp_anomaly")


def physics_features_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    out = feat.add_physics_features(with_geometry(aligned_rows(t, impute=True), t.sites))
    return out.select("site_id", "ts", *feat.PHYSICS_COLUMNS)


def interaction_features_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    return site_frame(t).select("site_id", "ts", *feat.INTERACTION_COLUMNS)


def feature_set_projection_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per candidate feature set and column, from the columns of the built dataset."""
    t = open_tables(spark, base)
    sets = feature_sets(site_frame(t, store=False).columns)
    rows = [(name, i + 1, c) for i, (name, cols) in enumerate(sets.items()) for c in cols]
    return spark.createDataFrame(rows, "set_name string, set_order int, column_name string")


def embargo_split_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    rows, _ = training_frame(t)
    return rows.filter("split is not null").select("site_id", "ts", "split")


def fraction_split_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    plants = t.sites.filter(F.col("panels").isNotNull()).select("site_id")
    rows = weather_rows(t).join(broadcast_small(plants), "site_id", "left_semi")
    return fraction_split(rows).select("site_id", "ts", "split")


def training_rows_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    rows, _ = training_frame(t)
    return rows


STANDARDIZE_DEFAULT_COLUMNS = ["temperature_2m", "relative_humidity_2m", "cloud_cover", "wind_speed_10m", "ghi_openmeteo", "ghi_cams"]


def standardize_job(spark: SparkSession, base: str) -> DataFrame:
    """Z-scores of training rows with statistics fitted on the train split; statistics are written too."""
    from terrasol.ml.scaling import fit_standardizer, to_long_z

    t = open_tables(spark, base)
    rows, _ = training_frame(t, features=STANDARDIZE_DEFAULT_COLUMNS[:-1])
    stats = fit_standardizer(rows.filter(F.col("split") == "train"), STANDARDIZE_DEFAULT_COLUMNS)
    stats = write_and_reload(spark, stats, "standardize_stats")
    return to_long_z(rows, stats, STANDARDIZE_DEFAULT_COLUMNS)


def air_quality_fill_cap_job(spark: SparkSession, base: str) -> DataFrame:
    """Serving-time air quality: clean rows, then fixed fills and upper caps per column."""
    from terrasol.operators.impute import fill_and_cap_air_quality

    t = open_tables(spark, base)
    rows = weather_rows(t).select("site_id", "ts", *AIR_QUALITY_MEASURES)
    return fill_and_cap_air_quality(rows).select("site_id", "ts", *AIR_QUALITY_MEASURES)


def feature_drift_job(spark: SparkSession, base: str, serving_start=None) -> DataFrame:
    """Training against serving distributions of six weather features per site (default: each site's last 60 days serve)."""
    from terrasol.operators.quality import feature_drift

    t = open_tables(spark, base)
    return feature_drift(weather_rows(t), serving_start=serving_start).select(
        "site_id", "feature", "side", "n", "mean", "std", "min", "median", "max"
    )


def plant_weather_rows(t: Tables) -> DataFrame:
    """Clean hourly weather of plant sites only (sites with panels)."""
    plants = t.sites.filter(F.col("panels").isNotNull()).select("site_id")
    return weather_rows(t).join(broadcast_small(plants), "site_id", "left_semi")


def with_sample_features(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly weather with the sun-based columns and cycles that sequence samples need; ``kt`` isn't clipped here."""
    out = feat.add_calendar_features(add_site_clocks(rows, sites, keep=SITE_GEOMETRY_COLUMNS), "ts_local")
    out = add_clear_sky(add_solar_geometry(out, "ts"), "ts")
    cosz = F.greatest(F.cos(F.radians("apparent_zenith")), F.lit(0.0))
    kt = F.coalesce(F.try_divide("ghi_openmeteo", F.when(F.col("clear_ghi") != 0, F.col("clear_ghi"))), F.lit(0.0))
    return out.withColumns({"cosz": cosz, "kt": kt}).withColumn("clear_ghi_cosz", F.col("clear_ghi") * F.col("cosz"))


def sequence_windows_job(spark: SparkSession, base: str, features: list[str] | None = None) -> DataFrame:
    """48-row input blocks and the next 24 GHI targets for every plant site."""
    t = open_tables(spark, base)
    rows = with_sample_features(plant_weather_rows(t), t.sites)
    return sequence_windows(rows, features or SAMPLE_FEATURES).select("site_id", "ts", "x", "y")
