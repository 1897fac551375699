"""Forecast and monitor jobs over a folder of raw tables.

The model table is a folder of parquet files, one row per series and
version; training appends a version, loading takes each series' latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import parse_timestamp_strict
from vigil.operators import config as C
from vigil.operators import density as D
from vigil.operators import forecast as FC
from vigil.operators import replay as R
from vigil.operators import series as S
from vigil.plans import monitor as M
from vigil.session import ensure_checkpoint_dir, fresh_dir
from vigil.sources import sinks
from vigil.sources.tables import read_table

DEFAULT_SETTING = {**FC.GRID[0], **FC.DEFAULT_SCALES}


# -- shared inputs ----------------------------------------------------------

def settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, horizon and calendar of every configured series."""
    return M.config(spark, data_dir).select("series_id", "freq", "predict_periods", "calendar", "valid")


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_holiday_calendar(read_table(spark, data_dir, "holiday_calendar"))


def masked_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved points with known-bad times blanked; training ignores NULL ``y``."""
    return C.mask_known_anomalies(M.resolved_points(spark, data_dir), read_table(spark, data_dir, "anomaly_times"))


def training_inputs(points: DataFrame, cfg: DataFrame, hol_table: DataFrame):
    """(training frame, holiday keys) for keyed points ``(series_id, ds, y)``."""
    hol = FC.holiday_keys(FC.holiday_features(points.select("series_id", "ds"), cfg, hol_table))
    windows = FC.backtest_windows(S.series_profile(points.where(F.col("y").isNotNull())))
    return FC.training_frame(points, hol, windows), hol


def _inputs(spark: SparkSession, data_dir: str):
    cfg = settings(spark, data_dir)
    pts = masked_points(spark, data_dir).select("series_id", "ds", "y")
    train, hol = training_inputs(pts, cfg, holidays(spark, data_dir))
    return pts, cfg, train, hol


def default_params(series: DataFrame, settings: list[dict] | None = None) -> DataFrame:
    """Every series with each setting; prior scales may be left out."""
    full = [{**FC.DEFAULT_SCALES, **s} for s in settings or [DEFAULT_SETTING]]
    rows = F.array(*[F.struct(*[F.lit(s[f]).alias(f) for f in FC.PARAM_FIELDS]) for s in full])
    return series.select("series_id").distinct().select("series_id", F.explode(rows).alias("s")).select("series_id", "s.*")


# -- registered jobs --------------------------------------------------------

def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.holiday_features(M.clean(spark, data_dir), settings(spark, data_dir), holidays(spark, data_dir))


def future_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.future_spine(M.resolved_points(spark, data_dir), settings(spark, data_dir))


def backtest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.backtest_windows(S.series_profile(M.clean(spark, data_dir)))


def fit_forecast_model(spark: SparkSession, data_dir: str, settings: list[dict] | None = None) -> DataFrame:
    """One coefficient row per series and setting (default: the first of the grid)."""
    pts, _, train, _ = _inputs(spark, data_dir)
    return FC.fit_models(train, default_params(pts, settings))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, cfg, train, hol = _inputs(spark, data_dir)
    models = FC.fit_models(train, default_params(pts))
    spine = FC.future_spine(pts, cfg)
    return FC.predict(models, spine, hol).select("series_id", "ds", "is_future", "yhat")


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, cfg, train, hol = _inputs(spark, data_dir)
    models = FC.fit_models(train, default_params(pts))
    spine = FC.future_spine(pts, cfg)
    return FC.predict(models, spine, hol).select("series_id", "ds", "is_future", "trend", "seasonal", "holidays", "yhat")


def backtest_score(spark: SparkSession, data_dir: str, settings: list[dict] | None = None) -> DataFrame:
    """Backtest and training error per series for each setting the caller names."""
    _, _, train, _ = _inputs(spark, data_dir)
    return FC.score_candidates(train, settings or [DEFAULT_SETTING])


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, train, _ = _inputs(spark, data_dir)
    return FC.grid_search(train)


def coordinate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, train, _ = _inputs(spark, data_dir)
    return FC.coordinate_search(train, FC.grid_search(train))


def forecast_series_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series forecast by the one additive model with all seasons and default priors.

    Its coefficients are the unique optimum of a convex problem, so the values can
    be reproduced. All clean points are fitted, known-bad times included. A series
    with fewer than two of them has null forecasts.
    """
    cfg, clean = settings(spark, data_dir), M.clean(spark, data_dir)
    spine = FC.future_spine(M.resolved_points(spark, data_dir), cfg)
    hol = FC.holiday_keys(FC.holiday_features(spine.select("series_id", "ds"), cfg, holidays(spark, data_dir)))
    enough = clean.groupBy("series_id").count().where("count >= 2")
    windows = FC.backtest_windows(S.series_profile(clean))
    models = FC.fit_models(FC.training_frame(clean, hol, windows), default_params(enough))
    found = FC.predict(models, spine, hol).select("series_id", "ds", "yhat")
    return spine.join(found, ["series_id", "ds"], "left").select("series_id", "ds", "is_future", "yhat")


def score_forecast_settings(spark: SparkSession, data_dir: str, settings: list[dict] | None = None) -> DataFrame:
    """Training and backtest error of any forecast settings, for every series.

    A setting has the switches ``yearly``, ``weekly`` and ``daily``, a ``mode`` and
    optional prior scales ``cps`` (changepoints), ``hps`` (holidays) and ``sps``
    (seasons); by default all 16 combinations of switches and modes are scored.
    Errors that can't be computed, and scores that need them, are null.
    """
    cands = [{**FC.DEFAULT_SCALES, **c} for c in settings or FC.GRID]
    cands = list({tuple(c[f] for f in FC.PARAM_FIELDS): c for c in cands}.values())
    points, _, train, _ = _inputs(spark, data_dir)
    windows = FC.backtest_windows(S.series_profile(M.clean(spark, data_dir)))
    fold = windows.select("series_id", "cutoff", "horizon_seconds", "weight")
    usable = train.drop("cutoff", "horizon_seconds", "weight").where("y is not null").join(fold, "series_id")
    scored = FC.score_candidates(usable, cands).join(fold.select("series_id", F.col("weight").alias("w")), "series_id")
    return scored.select(
        "series_id", "yearly", "weekly", "daily", "mode", F.col("cps").alias("changepoint_prior_scale"),
        F.col("hps").alias("holidays_prior_scale"), F.col("sps").alias("seasonality_prior_scale"), "train_mape",
        F.col("cv_mape").alias("backtest_mape"), F.col("w").alias("weight"),
        (F.col("w") * F.col("cv_mape") + (1 - F.col("w")) * F.col("train_mape")).alias("score"))


# -- model table ------------------------------------------------------------

STORED_MODEL_SCHEMA = T.StructType([*FC.MODEL_SCHEMA.fields, T.StructField("saved_at", T.TimestampType())])


def versioned(models: DataFrame) -> DataFrame:
    """The rows to store for new models: only ``started`` and ``online`` ones are kept."""
    return models.where(F.col("status").isin("started", "online")).withColumn("saved_at", F.current_timestamp())


def save_models(models: DataFrame, table: str) -> None:
    """Append a version of each model."""
    versioned(models).write.mode("append").parquet(table)


def latest_models(models: DataFrame) -> DataFrame:
    """Each series' latest stored model, with status ``load``."""
    latest = models.groupBy("series_id").agg(
        F.max_by(F.struct(*[c for c in models.columns if c != "series_id"]), "saved_at").alias("m")
    )
    return latest.select("series_id", "m.*").withColumn("status", F.lit("load")).drop("saved_at")


def load_models(spark: SparkSession, table: str) -> DataFrame:
    """The latest models of a table; an absent table loads nothing."""
    return latest_models(sinks.read_table(spark, table, STORED_MODEL_SCHEMA))


def train_models(train: DataFrame) -> DataFrame:
    """Grid search, coordinate search and final fit for every series of
    ``train``; status ``started``."""
    return FC.coordinate_search(train, FC.grid_search(train))


def train_forecast_models(
    spark: SparkSession, data_dir: str, table: str | None = None, due: DataFrame | None = None
) -> DataFrame:
    """Train series routed to forecasting that have no usable model, append
    the new models to ``table`` and return them."""
    table = table or fresh_dir(spark, "models")
    _, _, train, _ = _inputs(spark, data_dir)
    if due is None:
        routes = M.route_series_by_model_status(spark, data_dir, load_models(spark, table).select("series_id", "status"))
        due = routes.where(F.col("action") == "train").select("series_id")
    ensure_checkpoint_dir(spark)
    models = train_models(train.join(due, "series_id", "left_semi")).checkpoint()
    save_models(models, table)
    return models


def _drop_newest(points: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("series_id").orderBy(F.col("ds").desc())
    return points.withColumn("_r", F.row_number().over(w)).where(F.col("_r") > n).drop("_r")


def refresh_forecast_models(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Refit loaded models on current data from their old coefficients.

    Without an existing table, models are first fitted on all but the two
    newest points of each series and stored, so the refresh has models to
    start from.
    """
    table = table or fresh_dir(spark, "models")
    pts, cfg, train, _ = _inputs(spark, data_dir)
    if not sinks.path_exists(spark, table):
        older = _drop_newest(train, 2)
        save_models(FC.fit_models(older, default_params(pts)), table)
    ensure_checkpoint_dir(spark)
    refreshed = FC.refit_models(train, load_models(spark, table)).checkpoint()
    save_models(refreshed, table)
    return refreshed


def forecast_to_latest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Forecast stored models up to each series' newest observation.

    Without an existing table, models are fitted on all but the two newest
    points of each series, so the horizon has to be extended to catch up.
    """
    table = table or fresh_dir(spark, "models")
    pts, cfg, train, hol = _inputs(spark, data_dir)
    if not sinks.path_exists(spark, table):
        older = _drop_newest(train, 2)
        save_models(FC.fit_models(older, default_params(pts)), table)
    return FC.forecast_to_latest(load_models(spark, table), pts, cfg, hol)


# -- the monitor ------------------------------------------------------------

VERDICT_FIELDS = [
    ("series_id", T.StringType()), ("ds", T.TimestampNTZType()), ("y", T.DoubleType()), ("route", T.StringType()),
    ("model_status", T.StringType()), ("yhat", T.DoubleType()), ("y1", T.DoubleType()), ("delta2", T.DoubleType()),
    ("eps", T.DoubleType()), ("outlier_pred", T.IntegerType()), ("cycle", T.IntegerType()), ("cycle_max", T.IntegerType()),
    ("rule_NoCycle", T.IntegerType()), ("rule_AnomalyCycle", T.IntegerType()), ("sen_anomaly", T.IntegerType()),
    ("status", T.StringType()),
]
VERDICT_COLUMNS = [name for name, _ in VERDICT_FIELDS]


def monitor(
    points: DataFrame,
    cfg: DataFrame,
    hol_table: DataFrame,
    models: DataFrame | None = None,
    tune: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """One verdict per series for keyed points ``(series_id, ds, y)``
    (``y`` NULL at known-bad times); ``cfg`` is the effective monitor
    configuration.

    The configured cycle check and triage route every series; series routed
    to forecasting are scored with their stored model (``models``) or
    trained now (grid and coordinate search, or the default setting when
    ``tune`` is false), forecast up to their newest point, and their newest
    point is judged by density clustering of the residuals of the whole
    history. Returns ``(verdicts, new_models)``.
    """
    ensure_checkpoint_dir(points.sparkSession)
    # Stage boundaries are checkpointed: each stage's result feeds several
    # later branches, and training must run exactly once.
    points = points.checkpoint()
    clean = points.where(F.col("y").isNotNull())
    routed = M.configured_cycle_check(clean, cfg).select(
        "series_id", "route", "cycle", "cycle_max", "rule_NoCycle", "rule_AnomalyCycle", "sen_anomaly", "status"
    ).checkpoint()
    due = routed.where(F.col("route") == "forecast").select("series_id")
    train, hol = training_inputs(points.join(due, "series_id", "left_semi"), cfg, hol_table)
    train, hol = train.checkpoint(), hol.checkpoint()
    known = models.join(due, "series_id", "left_semi") if models is not None else None
    missing = due if known is None else due.join(known, "series_id", "left_anti")
    to_train = train.join(missing, "series_id", "left_semi")
    new_models = (train_models(to_train) if tune else FC.fit_models(to_train, default_params(missing))).checkpoint()
    use = new_models if known is None else known.unionByName(new_models.select(*known.columns))
    # Stored models catch up to the newest point; models trained in this run
    # already cover it, so they are scored on their own history.
    history = points.join(new_models.select("series_id"), "series_id", "left_semi").select("series_id", "ds")
    forecast = FC.predict(new_models, history, hol).select("series_id", "ds", "yhat")
    if known is not None:
        forecast = forecast.unionByName(FC.forecast_to_latest(known, points, cfg, hol))
    actual = forecast.join(clean, ["series_id", "ds"])
    feats = D.residual_features(actual.select("series_id", "ds", "y", "yhat")).checkpoint()
    eps = D.adaptive_eps(feats)
    flags = D.latest_outlier_flags(feats, eps)
    newest = clean.groupBy("series_id").agg(F.max("ds").alias("ds"))
    latest = (
        newest.join(feats.drop("y"), ["series_id", "ds"])
        .join(flags.select("series_id", "ds", "outlier_pred"), ["series_id", "ds"])
        .join(eps.select("series_id", "eps"), "series_id")
    )
    status = use.select("series_id", F.col("status").alias("model_status"))
    verdicts = (
        routed.join(newest, "series_id", "left")
        .join(clean.select("series_id", "ds", "y"), ["series_id", "ds"], "left")
        .join(latest, ["series_id", "ds"], "left")
        .join(status, "series_id", "left")
        .select(*VERDICT_COLUMNS)
    )
    return verdicts, new_models


def metric_monitor(
    spark: SparkSession, data_dir: str, table: str | None = None, tune: bool = True
) -> DataFrame:
    """Run the monitor over every series, training missing models into
    ``table`` and scoring the rest with their stored models."""
    table = table or fresh_dir(spark, "models")
    cfg = M.config(spark, data_dir)
    pts = masked_points(spark, data_dir).select("series_id", "ds", "y")
    stored = load_models(spark, table) if sinks.path_exists(spark, table) else None
    verdicts, new_models = monitor(pts, cfg, holidays(spark, data_dir), stored, tune)
    save_models(new_models, table)
    return verdicts


def metric_monitor_verdicts(
    spark: SparkSession, data_dir: str, table: str | None = None, tune: bool = True
) -> DataFrame:
    """The whole monitor with each verdict's forecast beside it.

    Series are routed by the configured cycle check. Those routed to forecasting
    take their model from ``table``, or are trained without the known-bad times
    and stored there. The newest point is then judged among all clean points, bad
    times included. ``forecast`` lists what the model gives for each of them.
    """
    table = table or fresh_dir(spark, "models")
    ensure_checkpoint_dir(spark)
    cfg, clean = M.config(spark, data_dir), M.clean(spark, data_dir).checkpoint()
    routed = M.configured_cycle_check(clean, cfg).select("series_id", "ds", "y", "route").checkpoint()
    due = routed.where("route = 'forecast'").select("series_id")
    judged = clean.join(due, "series_id", "left_semi")
    hol = FC.holiday_keys(FC.holiday_features(judged.select("series_id", "ds"), cfg, holidays(spark, data_dir))).checkpoint()
    stored = load_models(spark, table).join(due, "series_id", "left_semi").checkpoint()
    missing = due.join(stored, "series_id", "left_anti")
    points = masked_points(spark, data_dir).where("y is not null").select("series_id", "ds", "y")
    windows = FC.backtest_windows(S.series_profile(points))
    train = FC.training_frame(points, hol, windows).join(missing, "series_id", "left_semi")
    new = (train_models(train) if tune else FC.fit_models(train, default_params(missing))).checkpoint()
    save_models(new, table)
    models = stored.unionByName(new.select(*stored.columns))
    forecast = FC.predict(models, judged, hol).select("series_id", "ds", "y", "yhat").checkpoint()
    feats = D.residual_features(forecast).checkpoint()
    eps = D.adaptive_eps(feats).select("series_id", "eps")
    flags = D.latest_outlier_flags(feats, eps).select("series_id", "ds", "outlier_pred")
    newest = feats.join(flags, ["series_id", "ds"]).join(eps, "series_id").drop("y", "ds")
    whole = forecast.groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct("ds", "yhat"))).alias("forecast"))
    status = models.select("series_id", F.col("status").alias("model_status"))
    return routed.join(newest, "series_id", "left").join(whole, "series_id", "left").join(status, "series_id", "left").select(
        "series_id", "ds", "y", "route", "model_status", "yhat", "y1", "delta2", "eps", "outlier_pred", "forecast")


def monitor_verdict_backfill(
    spark: SparkSession, data_dir: str, first_day: str | None = None, last_day: str | None = None, tune: bool = True
) -> DataFrame:
    """The monitor's verdict for each past day, as it could have been given then.

    A day knows the rows that had arrived by its end, corrections included, and
    the bad times marked by then. A series' model is trained on the first day on
    which it is routed to forecasting, and serves all later days. Days without
    news repeat the last verdict. They run from a series' first row to the newest
    observation of all, or as far as ``first_day`` and ``last_day`` allow. Each
    series is shuffled once and replayed in one task.
    """
    parsed = S.parse_points(read_table(spark, data_dir, "metric_points")).where("ds is not null")
    cfg = M.config(spark, data_dir)
    marks = read_table(spark, data_dir, "anomaly_times").select(
        "series_id", parse_timestamp_strict("ds").alias("ds"), F.to_date("marked_at").alias("marked"))
    marks = marks.groupBy("series_id", "ds").agg(F.min("marked").alias("marked"))
    hol = FC.holiday_keys(FC.holiday_features(parsed.select("series_id", "ds").distinct(), cfg, holidays(spark, data_dir)))
    own = cfg.select("series_id", "valid", *R.SETTINGS)
    rows = parsed.join(marks, ["series_id", "ds"], "left").join(hol, ["series_id", "ds"], "left").join(own, "series_id", "left")
    rows = rows.select("series_id", "ds", "y", "loaded_at", "marked", "hol", F.coalesce("valid", F.lit(True)).alias("valid"),
                       *[F.coalesce(name, F.lit(default)).alias(name) for name, default in R.SETTINGS.items()])
    schema = T.StructType([T.StructField("as_of", T.DateType()), *[T.StructField(*f) for f in VERDICT_FIELDS]])
    ensure_checkpoint_dir(spark)
    verdicts = FC.by_series(rows).groupBy("series_id").applyInPandas(lambda pdf: R.replay_series(pdf, tune), schema).checkpoint()
    end = F.lit(last_day).cast("date") if last_day else F.lit(parsed.agg(F.to_date(F.max("ds"))).first()[0])
    following = F.lead("as_of").over(Window.partitionBy("series_id").orderBy("as_of"))
    until = F.least(F.coalesce(F.date_sub(following, 1), end), end)
    since = F.greatest("as_of", F.lit(first_day).cast("date")) if first_day else F.col("as_of")
    each = verdicts.withColumn("news", F.col("as_of")).withColumn("until", until).withColumn("since", since).where("since <= until")
    daily = each.withColumn("as_of", F.explode(F.sequence("since", "until")))
    repeated = F.when(F.col("model_status").isNotNull() & (F.col("as_of") > F.col("news")), "load").otherwise(F.col("model_status"))
    return daily.withColumn("model_status", repeated).select("series_id", "as_of", *VERDICT_COLUMNS[1:])
