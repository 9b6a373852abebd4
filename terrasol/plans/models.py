"""Model selection for GHI: compare regressors, ablate feature sets, stack, rank runs, refit the champion.

All jobs share one written copy of the embargoed daytime dataset per dataset folder
(in the model store), so the feature pipeline runs once and every fit starts from
durable files.  Fitting, scoring and metrics run on the executors; the driver only
holds run records (one row per fitted model).
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasol.functions.columns import round_half_up
from terrasol.ml import ghi_models as gm
from terrasol.ml import horizon as hz
from terrasol.operators import features as feat
from terrasol.operators.align import attach_sites, earliest_per_hour
from terrasol.operators.impute import climatology_impute
from terrasol.operators.metrics import segment_metrics
from terrasol.operators.sequences import SEQUENCE_FEATURES, sequence_windows
from terrasol.operators.splits import fraction_split
from terrasol.plans.common import open_tables, write_and_reload
from terrasol.plans.irradiance import (
    SITE_GEOMETRY_COLUMNS,
    TARGET,
    daytime_rows,
    feature_sets,
    plant_weather_rows,
    usable_rows,
    with_geometry,
    written_weather,
)
from terrasol.session import path_exists, rename
from terrasol.stores import model_store, newest_store, standing_table
from terrasol.sources.weather import AIR_QUALITY_MEASURES, WEATHER_MEASURES

DEFAULT_FEATURE_SET = "+season"
ABLATION_ROUNDS = 500
ABLATION_PATIENCE = 30
STACK_FOLDS = 5
# Base models of the stack, with the size of each.
STACK_BASES = {"boosted": {"maxIter": 500}, "forest": {"numTrees": 300}, "extra": {"numTrees": 300}}
RIDGE_ALPHA = 1.0


def selection_store(spark: SparkSession, base: str) -> str:
    """Where datasets, runs and models of model selection are kept."""
    return model_store(spark, base, "ghi", "weather_hourly", "radiation_raw", "sites")


def model_dataset(spark: SparkSession, base: str, store: str) -> DataFrame:
    """The daytime dataset of every site, written once to the model store and read back."""
    path = f"{store}/dataset"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        daytime_rows(open_tables(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def set_rows(frame: DataFrame, features: list[str], target: str = TARGET) -> DataFrame:
    """Rows with no NULL in the chosen features or the target, split with an embargo after each cut."""
    return usable_rows(frame, features, target).filter("split is not null")


def _empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _segment_pairs(scored: DataFrame, model: str) -> DataFrame:
    return scored.select(
        "site_id",
        "ts",
        F.lit(model).alias("model"),
        F.hour("ts").alias("hour"),
        "season",
        "cloud_cover",
        F.col(TARGET),
        (F.col("prediction") - F.col(TARGET)).alias("e"),
    )


# ---------------------------------------------------------------- comparison


def best_feature_set(spark: SparkSession, base: str, store: str) -> str:
    """The set whose ablation run has the best validation R2 (the smaller set on ties); all features without any run."""
    if not gm.has_runs(spark, store, "ablation:"):
        feature_ablation(spark, base)
    runs = recorded_runs(spark, store).filter(F.col("run_name").startswith("ablation:") & F.col("val_r2").isNotNull())
    best = runs.orderBy(F.col("val_r2").desc(), "n_features").first()
    return best["feature_set"] if best else DEFAULT_FEATURE_SET


def regressor_comparison(spark: SparkSession, base: str, feature_set: str | None = None, models: list[str] | None = None) -> DataFrame:
    """Fit each GHI model on the train split (boosted ones stop early on validation), record and store it.

    Without ``feature_set`` the models get the best set of the feature ablation.
    """
    store = selection_store(spark, base)
    frame = model_dataset(spark, base, store)
    feature_set = feature_set or best_feature_set(spark, base, store)
    feats = feature_sets(frame.columns)[feature_set]
    extra = [c for c in ("season", "cloud_cover") if c not in feats]
    rows = set_rows(frame, feats).select("site_id", "ts", "split", TARGET, *feats, *extra)
    train = rows.filter(F.col("split") == "train").cache()
    val = rows.filter(F.col("split") == "validation").cache()
    out, runs = [], []
    names = models or gm.GHI_MODEL_NAMES
    if _empty(train):
        # Nothing to fit: the split cuts leave no training rows in this data.
        out, names = [(name, None, None, None, None, None, None, None, None) for name in names], []
    fitted = gm.fit_all(spark, [(name, lambda name=name: (_now(), *gm.timed_fit(name, train, feats, TARGET, val))) for name in names])
    for name, (started, model, secs) in zip(names, fitted):
        run = gm.new_run(f"comparison:{name}", name, feature_set, feats, {"model": name, "rounds": gm.boosting_rounds(model)})
        run["started_at"] = started
        tr = gm.metrics_row(gm.predict(model, train), TARGET)
        val_scored = gm.predict(model, val).cache()
        va = gm.metrics_row(val_scored, TARGET)
        direction = gm.direction_share(val_scored, TARGET)
        segment_metrics(_segment_pairs(val_scored, name)).withColumn("run_id", F.lit(run["run_id"])).write.mode("append").parquet(f"{store}/segments")
        val_scored.unpersist()
        gm.save_model(store, run["run_id"], model, feats)
        run.update(
            train_rows=tr["n"], val_rows=va["n"], train_r2=tr["r2"], val_r2=va["r2"], val_mae=va["mae"],
            val_rmse=va["rmse"], val_bias=va["bias"], fit_seconds=secs,
        )
        runs.append(run)
        gap = None if tr["r2"] is None or va["r2"] is None else round(tr["r2"] - va["r2"], 4)
        out.append((name, tr["r2"], va["r2"], va["mae"], va["rmse"], va["bias"], gap, direction, secs))
    if runs:
        gm.append_runs(spark, store, runs)
    train.unpersist()
    val.unpersist()
    return spark.createDataFrame(
        out,
        "model string, train_r2 double, val_r2 double, val_mae double, val_rmse double, val_bias double, "
        "overfit_gap double, val_direction_accuracy double, fit_seconds double",
    )


def regressor_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    return regressor_comparison(spark, base)


# ---------------------------------------------------------------- ablation


def feature_ablation(spark: SparkSession, base: str, rounds: int = ABLATION_ROUNDS) -> DataFrame:
    """One boosted model per cumulative feature set; the best set has the highest rounded validation R2."""
    store = selection_store(spark, base)
    frame = model_dataset(spark, base, store)
    sets = feature_sets(frame.columns)
    results, runs, splits = [], [], {}
    for name, feats in sets.items():
        rows = set_rows(frame, feats).select("site_id", "ts", "split", TARGET, *feats)
        splits[name] = [rows.filter(F.col("split") == part).cache() for part in ("train", "validation")]
    names = [name for name, (train, _) in splits.items() if not _empty(train)]

    def fit(name: str) -> tuple:
        train, val = splits[name]
        return _now(), *gm.timed_fit("xgboost", train, sets[name], TARGET, val, patience=ABLATION_PATIENCE, maxIter=rounds)

    fitted = dict(zip(names, gm.fit_all(spark, [("xgboost", lambda name=name: fit(name)) for name in names])))
    for name, feats in sets.items():
        train, val = splits[name]
        if name not in fitted:
            results.append([name, len(feats), 0, val.count(), None, None])
            continue
        started, model, secs = fitted[name]
        run = gm.new_run(f"ablation:{name}", "xgboost", name, feats, {"model": "xgboost", "rounds": gm.boosting_rounds(model)})
        run["started_at"] = started
        tr = gm.metrics_row(gm.predict(model, train), TARGET)
        va = gm.metrics_row(gm.predict(model, val), TARGET)
        gm.save_model(store, run["run_id"], model, feats)
        run.update(
            train_rows=tr["n"], val_rows=va["n"], train_r2=tr["r2"], val_r2=va["r2"], val_mae=va["mae"],
            val_rmse=va["rmse"], val_bias=va["bias"], fit_seconds=secs,
        )
        runs.append(run)
        results.append([name, len(feats), tr["n"], va["n"], va["r2"], va["rmse"]])
        train.unpersist()
        val.unpersist()
    scores = [r[4] if r[4] is not None else float("-inf") for r in results]
    best = scores.index(max(scores))
    if runs:
        gm.append_runs(spark, store, runs)
    return spark.createDataFrame(
        [(*r, i == best) for i, r in enumerate(results)],
        "set_name string, n_features int, train_rows bigint, val_rows bigint, val_r2 double, val_rmse double, is_best boolean",
    )


def feature_ablation_job(spark: SparkSession, base: str) -> DataFrame:
    return feature_ablation(spark, base)


# ---------------------------------------------------------------- unseen climates

UNSEEN_ROUNDS = 100
UNSEEN_RATE = 0.1


def unseen_climate_errors(rows: DataFrame, features: list[str], target: str = TARGET, **settings) -> DataFrame:
    """Errors of a boosted model at the sites of each ``climate``, fitted on the rows of all other climates.

    The number of rounds is fixed, so the tested climate can't influence the fit.  Beside them stands the error of
    always forecasting the mean target of the rows fitted on.  With a single climate there is nothing to fit on.
    """
    spark = rows.sparkSession
    settings = {"maxIter": UNSEEN_ROUNDS, "stepSize": UNSEEN_RATE, **settings}
    sizes = rows.groupBy("climate").agg(F.countDistinct("site_id").alias("sites"), F.count(F.lit(1)).alias("n"), F.sum(target).alias("sum"))
    sizes = sizes.orderBy("climate").collect()  # one row per climate
    total = sum(r["n"] for r in sizes)
    out = []
    learnt = [r["climate"] for r in sizes if total > r["n"]]

    def fit(climate: str):
        return gm.fit_model("boosted", rows.filter(F.col("climate") != climate), features, target, **settings)

    fitted = dict(zip(learnt, gm.fit_all(spark, [("boosted", lambda climate=climate: fit(climate)) for climate in learnt])))
    for r in sizes:
        climate, others = r["climate"], total - r["n"]
        if not others:
            out.append((climate, r["sites"], 0, r["n"], None, None, None, None, None))
            continue
        mean = sum(o["sum"] for o in sizes if o["climate"] != climate) / others
        model = fitted[climate]
        tested = rows.filter(F.col("climate") == climate)
        errors = gm.metrics_row(gm.predict(model, tested), target)
        plain = tested.agg(round_half_up(F.avg(F.abs(F.col(target) - F.lit(mean))), 4)).first()[0]
        out.append((climate, r["sites"], others, r["n"], errors["r2"], errors["mae"], errors["rmse"], errors["bias"], plain))
    return spark.createDataFrame(
        out,
        "climate string, test_sites bigint, train_rows bigint, test_rows bigint, "
        "r2 double, mae double, rmse double, bias double, baseline_mae double",
    )


def unseen_climate_test_job(spark: SparkSession, base: str) -> DataFrame:
    """How well a GHI model serves sites of a climate that it has never seen."""
    tables = open_tables(spark, base)
    frame = model_dataset(spark, base, selection_store(spark, base))
    feats = feature_sets(frame.columns)[DEFAULT_FEATURE_SET]
    rows = frame.dropna(subset=[*feats, TARGET]).select("site_id", TARGET, *feats)
    rows = attach_sites(rows, tables.sites, "climate").cache()
    out = unseen_climate_errors(rows, feats)
    rows.unpersist()
    return out


# ---------------------------------------------------------------- stacking


def time_folds(rows: DataFrame, folds: int = STACK_FOLDS, entity: str = "site_id", ts: str = "ts") -> DataFrame:
    """Fold 0..folds-1 by time order within each entity: equal consecutive shares of its rows."""
    n = F.count(F.lit(1)).over(Window.partitionBy(entity))
    pos = F.row_number().over(Window.partitionBy(entity).orderBy(ts)) - F.lit(1)
    return rows.withColumn("_fold", F.floor(pos * F.lit(folds) / n).cast("int"))


def stored_fit(spark: SparkSession, store: str, name: str, fit, features: list[str]):
    """The model stored under ``name``, fitted and stored first if it isn't there, so that a stopped job goes on."""
    path = f"{store}/models/{name}"
    if not path_exists(spark, f"{path}/features.json/_SUCCESS"):
        # What a stopped job left of the model stays out of the way.
        part = f"{name}-{uuid.uuid4().hex}"
        gm.save_model(store, part, fit(), features)
        rename(spark, f"{store}/models/{part}", path)
    return gm.load_model(spark, path)[0]


def fit_stack(train: DataFrame, features: list[str], store: str, name: str, target: str = TARGET, folds: int = STACK_FOLDS, alpha: float = RIDGE_ALPHA, bases: dict | None = None):
    """Out-of-fold base predictions (one per training row and base), a ridge over them plus the features,
    and base models refitted on all training rows.  Returns (bases, ridge, meta_columns).

    Base models are stored below ``name`` as they finish; a second call with the same ``train`` only loads them.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    spark = train.sparkSession
    bases = bases or STACK_BASES
    folded = time_folds(train).cache()
    oof = folded

    def fit(b: str, fold: int | None = None):
        """The base model for all rows; for a fold, its forecasts there by a model of the other folds, which isn't kept in memory."""
        rows = folded if fold is None else folded.filter(F.col("_fold") != fold)
        path = f"{name}/{b}" if fold is None else f"{name}/{b}-{fold}"
        model = stored_fit(spark, store, path, lambda: gm.fit_model(b, rows, features, target, **bases[b]), features)
        if fold is None:
            return model
        forecasts = gm.predict(model, folded.filter(F.col("_fold") == fold), out=f"oof_{b}")
        return write_and_reload(spark, forecasts.select("site_id", "ts", f"oof_{b}"), "fold_forecasts")

    jobs = [(b, fold) for b in bases for fold in [*range(folds), None]]
    fitted = dict(zip(jobs, gm.fit_all(spark, [(job[0], lambda job=job: fit(*job)) for job in jobs])))
    for b in bases:
        parts = [fitted[b, fold] for fold in range(folds)]
        oof = oof.join(functools.reduce(DataFrame.unionByName, parts), ["site_id", "ts"])
    meta_cols = [f"oof_{b}" for b in bases] + features
    n = folded.count()
    ridge = Pipeline(
        stages=[
            VectorAssembler(inputCols=meta_cols, outputCol="features", handleInvalid="keep"),
            LinearRegression(labelCol=target, regParam=alpha / max(n, 1), elasticNetParam=0.0, standardization=False),
        ]
    ).fit(oof)
    whole = {b: fitted[b, None] for b in bases}
    folded.unpersist()
    return whole, ridge, meta_cols


def score_stack(bases: dict, ridge, rows: DataFrame) -> DataFrame:
    out = rows
    for b, model in bases.items():
        out = gm.predict(model, out, out=f"oof_{b}")
    return gm.predict(ridge, out)


def _save_stack(store: str, run_id: str, bases: dict, ridge, features: list[str], about: dict | None = None) -> None:
    for name, fitted in bases.items():
        gm.save_model(store, f"{run_id}/bases/{name}", fitted, features)
    gm.save_model(store, run_id, ridge, features, about)


def load_stack(spark: SparkSession, store: str, run_id: str) -> tuple:
    """The base models and the ridge model of a stored stack, as ``score_stack`` takes them."""
    path = f"{store}/models/{run_id}"
    return {name: gm.load_model(spark, f"{path}/bases/{name}")[0] for name in STACK_BASES}, gm.load_model(spark, path)[0]


def stacking(spark: SparkSession, base: str, feature_set: str = DEFAULT_FEATURE_SET) -> DataFrame:
    store = selection_store(spark, base)
    frame = model_dataset(spark, base, store)
    feats = feature_sets(frame.columns)[feature_set]
    rows = set_rows(frame, feats).select("site_id", "ts", "split", TARGET, *feats)
    train = rows.filter(F.col("split") == "train")
    val = rows.filter(F.col("split") == "validation").cache()
    schema = (
        "model string, val_r2 double, val_mae double, val_rmse double, "
        "base_boosted_val_r2 double, base_forest_val_r2 double, base_extra_val_r2 double"
    )
    if _empty(train) or _empty(val):
        return spark.createDataFrame([("stacking", None, None, None, None, None, None)], schema)
    run = gm.new_run("stacking", "stacking", feature_set, feats, {"model": "stacking", "folds": STACK_FOLDS, "alpha": RIDGE_ALPHA})
    run["started_at"] = _now()
    bases, ridge, _ = fit_stack(train, feats, store, f"stack-train-{len(feats)}")
    _save_stack(store, run["run_id"], bases, ridge, feats)
    scored = score_stack(bases, ridge, val).cache()
    va = gm.metrics_row(scored, TARGET)
    base_r2 = {b: gm.metrics_row(scored, TARGET, pred=f"oof_{b}")["r2"] for b in STACK_BASES}
    run.update(val_rows=va["n"], val_r2=va["r2"], val_mae=va["mae"], val_rmse=va["rmse"], val_bias=va["bias"])
    gm.append_runs(spark, store, [run])
    scored.unpersist()
    val.unpersist()
    return spark.createDataFrame(
        [("stacking", va["r2"], va["mae"], va["rmse"], base_r2["boosted"], base_r2["forest"], base_r2["extra"])], schema
    )


def stacking_job(spark: SparkSession, base: str) -> DataFrame:
    return stacking(spark, base)


# ---------------------------------------------------------------- runs


def ensure_selection_runs(spark: SparkSession, base: str) -> str:
    """Make sure the runs table holds comparison, ablation and stacking runs; returns the store."""
    store = selection_store(spark, base)
    if not gm.has_runs(spark, store, "comparison:"):
        regressor_comparison(spark, base)
    if not gm.has_runs(spark, store, "ablation:"):
        feature_ablation(spark, base)
    if not gm.has_runs(spark, store, "stacking"):
        stacking(spark, base)
    return store


def leaderboard(runs: DataFrame) -> DataFrame:
    """Runs with a validation R2, ranked by it (descending), then start time, then run id.

    The runs table holds one row per fitted model, so its size follows the number of
    experiments, not the data; one ordered window over it is cheap.
    """
    w = Window.orderBy(F.col("val_r2").desc(), F.col("started_at").asc(), F.col("run_id").asc())
    return runs.filter(F.col("val_r2").isNotNull() & ~F.coalesce(F.col("is_champion"), F.lit(False))).withColumn(
        "rank", F.row_number().over(w).cast("int")
    )


def recorded_runs(spark: SparkSession, store: str) -> DataFrame:
    runs = gm.read_runs(spark, store)
    try:
        runs.limit(1).count()
        return runs
    except Exception:
        return spark.createDataFrame([], gm.RUNS_SCHEMA)


def run_leaderboard_job(spark: SparkSession, base: str) -> DataFrame:
    store = ensure_selection_runs(spark, base)
    return leaderboard(recorded_runs(spark, store)).select("run_id", "run_name", "val_r2", "rank")


def top_importances(spark: SparkSession, base: str, top: int = 30) -> DataFrame:
    """The most important features of each tree model of the latest comparison."""
    store = selection_store(spark, base)
    if not gm.has_runs(spark, store, "comparison:"):
        regressor_comparison(spark, base)
    runs = recorded_runs(spark, store).filter(F.col("run_name").startswith("comparison:"))
    latest = runs.withColumn("_r", F.row_number().over(Window.partitionBy("model").orderBy(F.col("started_at").desc()))).filter("_r = 1")
    rows = []
    for r in latest.select("run_id", "model").collect():
        model, meta = gm.load_model(spark, f"{store}/models/{r['run_id']}")
        imp = gm.importances(model)
        if imp is None:
            continue
        ranked = sorted(zip(meta["features"], imp), key=lambda p: (-p[1], p[0]))[:top]
        rows += [(r["model"], i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def top_importances_job(spark: SparkSession, base: str) -> DataFrame:
    return top_importances(spark, base)


def champion_refit(spark: SparkSession, base: str) -> DataFrame:
    """Refit the leaderboard winner on train plus validation, score the test split, store it as champion."""
    store = ensure_selection_runs(spark, base)
    frame = model_dataset(spark, base, store)
    win = leaderboard(recorded_runs(spark, store)).filter("rank = 1").first()
    schema = (
        "model string, feature_set string, n_features int, train_rows bigint, test_rows bigint, "
        "test_r2 double, test_mae double, test_rmse double, test_bias double"
    )
    if win is None:
        # No run has a validation score yet (no training rows under the split cuts).
        return spark.createDataFrame([], schema)
    feats = feature_sets(frame.columns)[win["feature_set"]]
    rows = set_rows(frame, feats).select("site_id", "ts", "split", TARGET, *feats)
    fit_rows = rows.filter(F.col("split").isin("train", "validation")).cache()
    test = rows.filter(F.col("split") == "test").cache()
    run = gm.new_run(f"champion:{win['run_name']}", win["model"], win["feature_set"], feats, {"refit_of": win["run_id"]})
    run["started_at"] = _now()
    run["is_champion"] = True
    if win["model"] == "stacking":
        bases, model, _ = fit_stack(fit_rows, feats, store, f"stack-refit-{len(feats)}")
        scored = score_stack(bases, model, test)
    else:
        # As many rounds as the winner kept: there are no rows left to stop on.
        rounds = json.loads(win["params"]).get("rounds")
        model = gm.fit_model(win["model"], fit_rows, feats, TARGET, **({"maxIter": rounds} if rounds else {}))
        scored = gm.predict(model, test)
    te = gm.metrics_row(scored, TARGET)
    n_fit = fit_rows.count()
    about = {"model": win["model"], "feature_set": win["feature_set"]}
    if win["model"] == "stacking":
        _save_stack(store, run["run_id"], bases, model, feats, about)
    else:
        gm.save_model(store, run["run_id"], model, feats, about)
    run.update(train_rows=n_fit, val_rows=te["n"], fit_seconds=None)
    gm.append_runs(spark, store, [run])
    fit_rows.unpersist()
    test.unpersist()
    return spark.createDataFrame(
        [(win["model"], win["feature_set"], len(feats), n_fit, te["n"], te["r2"], te["mae"], te["rmse"], te["bias"])], schema
    )


def champion_refit_job(spark: SparkSession, base: str) -> DataFrame:
    return champion_refit(spark, base)


# ---------------------------------------------------------------- multi-horizon


def ensure_horizon_model(train: DataFrame, path: str) -> None:
    """Fit the 24-lead forecaster on ``train`` and store it with its input scalers at ``path``, unless it is there."""
    if path_exists(train.sparkSession, f"{path}/scalers/_SUCCESS"):
        return
    columns = hz.input_columns(SEQUENCE_FEATURES)
    scalers = hz.fit_scalers(train, columns)
    hz.fit(hz.scale(train, scalers), columns).write().overwrite().save(f"{path}/model")
    stored = [(place, name, *scalers[name]) for place, name in enumerate(columns)]
    train.sparkSession.createDataFrame(stored, "place int, name string, mean double, deviation double").write.mode("overwrite").parquet(f"{path}/scalers")


def forecast_leads(rows: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_ghi`` to (sample, lead) rows by the forecaster stored at ``path``."""
    stored = rows.sparkSession.read.parquet(f"{path}/scalers").orderBy("place").collect()
    return hz.forecast(PipelineModel.load(f"{path}/model"), hz.scale(rows, {r["name"]: (r["mean"], r["deviation"]) for r in stored}))


def horizon_rows(weather: DataFrame) -> DataFrame:
    """(sample, lead) rows of plant weather; a sample takes the split of its own hour in the site's series."""
    splits = fraction_split(weather.select("site_id", "ts")).select("site_id", "ts", "split")
    samples = sequence_windows(weather, SEQUENCE_FEATURES).join(splits, ["site_id", "ts"], "inner")
    return hz.lead_rows(samples, SEQUENCE_FEATURES, SEQUENCE_FEATURES.index("ghi_openmeteo"))


def stored_horizon_model(spark: SparkSession, base: str, rows: DataFrame | None = None) -> str | None:
    """Where the forecaster of a folder of tables is stored, fitted first if need be; None without train samples.

    Without ``rows`` the newest one will do, whatever has landed since.
    """
    path = model_store(spark, base, "horizon", "weather_hourly", "sites")
    if rows is None:
        path = newest_store(spark, base, "horizon", "scalers/_SUCCESS") or path
    if not path_exists(spark, f"{path}/scalers/_SUCCESS"):
        if rows is None:
            rows = write_and_reload(spark, horizon_rows(plant_weather_rows(open_tables(spark, base))), "horizon_rows")
        train = rows.filter(F.col("split") == "train")
        if _empty(train):
            return None
        ensure_horizon_model(train, path)
    return path


def multi_horizon_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast the next 24 hours from each test sample of every plant site, by the stored forecaster."""
    rows = write_and_reload(spark, horizon_rows(plant_weather_rows(open_tables(spark, base))), "horizon_rows")
    test = rows.filter(F.col("split") == "test")
    path = stored_horizon_model(spark, base, rows)
    scored = forecast_leads(test, path) if path else test.withColumn("predicted_ghi", F.lit(None).cast("double"))
    return scored.select("site_id", "ts", "lead", "predicted_ghi", "actual_ghi")


def multi_horizon_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return multi_horizon_forecast(spark, base)


# ---------------------------------------------------------------- batch scoring

WARMUP_ROWS = 168
SCORING_DAYS_BACK = 60
SCORING_DAYS_AHEAD = 6


def serving_frame(t, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Dataset features of every site over [start, end] on the solar clock, from weather alone.

    Fills, monthly departures and rain counters follow each site's whole history, as in the training dataset; lags
    and rolling windows read up to 168 rows before ``start``.
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    wx = feat.add_days_since_rain(climatology_impute(written_weather(t)))
    wx = feat.add_group_departure(wx, "temperature_2m", "ts_solar", "temp_anomaly")
    columns = [*WEATHER_MEASURES, "is_day", *AIR_QUALITY_MEASURES, "aerosol_data_real", "days_since_rain", "temp_anomaly"]
    hourly = earliest_per_hour(wx.withColumnRenamed("ts", "weather_ts"), "ts_solar", ["weather_ts", *columns]).drop("orig")
    newest_first = Window.partitionBy("site_id", F.col("ts") < lo).orderBy(F.col("ts").desc())
    hourly = hourly.filter(F.col("ts") <= hi).withColumn("_back", F.row_number().over(newest_first))
    hourly = hourly.filter((F.col("ts") >= lo) | (F.col("_back") <= WARMUP_ROWS)).drop("_back")
    # No satellite radiation at serving time: its clearness index stays NULL.
    out = with_geometry(hourly.withColumn("ghi_cams", F.lit(None).cast("double")), t.sites).drop("ghi_cams")
    out = feat.add_lag_and_rolling_features(feat.add_calendar_features(out, "ts"))
    out = feat.add_interaction_features(feat.add_physics_features(out))
    return out.filter(F.col("ts") >= lo).drop(*SITE_GEOMETRY_COLUMNS)


def batch_scoring(spark: SparkSession, base: str, start_date: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """Score every stored GHI model over the date range for every site, constrain and upsert the forecasts.

    The stored models are the latest comparison run of each model name, each with its
    ordered feature list, and are used however much has landed since; a model with no stored run is skipped.  NULL inputs become 0.
    Predictions pass the forecast constraints (floor at 0, zero at night, clear-sky cap)
    and are upserted into the dataset's standing ``predictions`` table by (site, model,
    hour), partitioned by day.  "Today" defaults to the last day of delivered weather.
    """
    import logging

    from terrasol.operators.forecasts import apply_constraints, forecast_summary, upsert_table
    from terrasol.session import fresh_dir

    t = open_tables(spark, base)
    store = newest_store(spark, base, "ghi", "runs/_SUCCESS")
    if store is None or not gm.has_runs(spark, store, "comparison:"):
        store = selection_store(spark, base)
        if not gm.has_runs(spark, store, "comparison:"):
            regressor_comparison(spark, base)
    if start_date is None or end_date is None:
        today = t.weather_hourly.agg(F.max("ts")).first()[0]
        today = (today or dt.datetime(1970, 1, 1)).date()
        start_date = start_date or today - dt.timedelta(days=SCORING_DAYS_BACK)
        end_date = end_date or today + dt.timedelta(days=SCORING_DAYS_AHEAD)
    start = dt.datetime.combine(start_date, dt.time())
    end = dt.datetime.combine(end_date, dt.time(23))
    schema = "site_id string, model string, ts timestamp_ntz, predicted_ghi double"
    runs = recorded_runs(spark, store).filter(F.col("run_name").startswith("comparison:"))
    latest = runs.withColumn("_r", F.row_number().over(Window.partitionBy("model").orderBy(F.col("started_at").desc()))).filter("_r = 1")
    stored = {r["model"]: r["run_id"] for r in latest.select("model", "run_id").collect()}
    frame = None
    parts = []
    for name in gm.GHI_MODEL_NAMES:
        if name not in stored:
            continue
        if frame is None:
            frame = write_and_reload(spark, serving_frame(t, start, end), "serving_frame")
        model, meta = gm.load_model(spark, f"{store}/models/{stored[name]}")
        feats = meta["features"]
        keep = list(dict.fromkeys(["site_id", "ts", "is_day_pvlib", "cos_zenith", "clear_ghi", *feats]))
        rows = frame.select(*keep).fillna(0.0, subset=feats)
        scored = gm.predict(model, rows).withColumn("model", F.lit(name))
        parts.append(apply_constraints(scored, value="prediction").select("site_id", "model", "ts", "predicted_ghi", "is_day_pvlib", F.date_format("ts", "yyyy-MM-dd").alias("day")))
    if not parts:
        return spark.createDataFrame([], schema)
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    allp = write_and_reload(spark, allp, "scored_hours")
    for r in forecast_summary(allp).groupBy("model").agg(F.max("peak").alias("peak"), F.avg("day_mean").alias("day_mean")).collect():
        logging.getLogger("terrasol.batch_scoring").info("model %s: peak %.1f, daytime mean %.1f", r["model"], r["peak"] or 0.0, r["day_mean"] or 0.0)
    table = upsert_table(spark, allp.drop("is_day_pvlib"), standing_table(spark, base, "predictions"), ["site_id", "model", "ts"], "day", fresh_dir(spark, "predictions_staging"))
    in_range = (F.col("ts") >= F.lit(start).cast("timestamp_ntz")) & (F.col("ts") <= F.lit(end).cast("timestamp_ntz"))
    return table.filter(in_range & F.col("model").isin(list(stored))).select("site_id", "model", "ts", "predicted_ghi")


def batch_scoring_job(spark: SparkSession, base: str) -> DataFrame:
    return batch_scoring(spark, base)
