"""Metric-monitor jobs over a folder of raw tables.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame covering every series of ``metric_points``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import nan_to_null
from vigil.operators import config as C
from vigil.operators import density as D
from vigil.operators import series as S
from vigil.operators import spectrum as P
from vigil.session import ensure_checkpoint_dir, fresh_dir
from vigil.sources.tables import read_table


# -- inputs -----------------------------------------------------------------

def resolved_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (series_id, ds), NULL values kept."""
    return S.resolve_points(S.parse_points(read_table(spark, data_dir, "metric_points")))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with a value, the input of every analysis."""
    return S.clean_points(resolved_points(spark, data_dir))


def config(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.effective_monitor_config(
        read_table(spark, data_dir, "monitor_config"), read_table(spark, data_dir, "holiday_calendar")
    )


def _freq(spark: SparkSession, data_dir: str) -> DataFrame:
    return config(spark, data_dir).select("series_id", "freq")


# -- ingest and housekeeping -------------------------------------------------

def ingest_metric_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean points table and the quarantine of unreadable rows
    below ``out_dir``; returns the clean table as written.

    Both outputs are replaced as a whole, so a rerun gives the same tables.
    """
    out_dir = out_dir or fresh_dir(spark, "metric_points")
    parsed = S.parse_points(read_table(spark, data_dir, "metric_points"))
    S.resolve_points(parsed).write.mode("overwrite").parquet(f"{out_dir}/points")
    S.quarantined_points(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/points")


def conflicting_points(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = S.parse_points(read_table(spark, data_dir, "metric_points"))
    return S.conflicting_points(parsed, S.resolve_points(parsed))


def effective_monitor_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return config(spark, data_dir)


def valid_holiday_calendar(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean holiday rows; the others are written to ``<out_dir>/quarantine`` with a reason."""
    out_dir = out_dir or fresh_dir(spark, "holiday_calendar")
    calendar = read_table(spark, data_dir, "holiday_calendar")
    C.quarantined_holidays(calendar).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return C.valid_holiday_calendar(calendar)


def mask_known_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.mask_known_anomalies(resolved_points(spark, data_dir), read_table(spark, data_dir, "anomaly_times"))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_profile(resolved_points(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_gaps(resolved_points(spark, data_dir), _freq(spark, data_dir))


def unfit_series(spark: SparkSession, data_dir: str, as_of: str = "2026-05-05 00:00:00") -> DataFrame:
    return S.unfit_series(resolved_points(spark, data_dir), _freq(spark, data_dir), as_of)


# -- periodicity ------------------------------------------------------------

def smoothed_series(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    return S.moving_average(clean(spark, data_dir), window).select("series_id", "t", "ds", "sma")


def detrended_series(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    smoothed = S.moving_average(clean(spark, data_dir), window)
    return S.detrend(smoothed).select("series_id", "t", "ds", "sma", "slope", "detrended")


def periodogram(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    return P.periodogram(S.detrend(S.moving_average(clean(spark, data_dir), window)))


def dominant_periods(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    return P.dominant_periods(P.periodogram(S.detrend(S.moving_average(clean(spark, data_dir), window))))


def sensitivity_check(spark: SparkSession, data_dir: str, cycle_day: int = 365, sen_level: int = 90) -> DataFrame:
    return S.sensitivity(clean(spark, data_dir), cycle_day, sen_level)


def sensitivity_threshold_approx(
    spark: SparkSession, data_dir: str, cycle_day: int = 365, sen_level: int = 90
) -> DataFrame:
    return S.sensitivity_approx(clean(spark, data_dir), cycle_day, sen_level)


def cycle_check(spark: SparkSession, data_dir: str, cycle_day: int = 365, sen_level: int = 90, window: int = 5) -> DataFrame:
    return P.cycle_check(clean(spark, data_dir), cycle_day, sen_level, window)


def monitor_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.triage(cycle_check(spark, data_dir)).select("series_id", "ds", "route")


def triage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    metric = config(spark, data_dir).select(
        "series_id", F.split_part("metric_name", F.lit("."), F.lit(1)).alias("metric")
    )
    routes = monitor_triage(spark, data_dir).join(metric, "series_id", "left")
    return routes.groupBy("metric", "route").agg(F.count(F.lit(1)).alias("series_cnt"))


def configured_cycle_check(points: DataFrame, cfg: DataFrame) -> DataFrame:
    """Cycle check and triage with each series' own settings.

    Series without settings use the defaults; series with invalid settings
    give a ``bad_config`` row with every computed column NULL.
    """
    settings = cfg.select("series_id", "valid", "smooth_n", "cycle_day", "sen_level")
    df = S.by_series(points).join(settings, "series_id", "left")
    good = df.where(F.coalesce("valid", F.lit(True))).select(
        "series_id", "ds", "y", *[F.coalesce(name, F.lit(default)).alias(name) for name, default in P.SETTINGS.items()])
    checked = P.check_each_series(good)
    bad = cfg.where(~F.col("valid")).select("series_id")
    bad_rows = bad.select(
        "series_id",
        *[F.lit(None).cast(checked.schema[c].dataType).alias(c) for c in checked.columns
          if c not in ("series_id", "status", "route")],
        F.lit("bad_config").alias("status"),
        F.lit("bad_config").alias("route"),
    )
    return checked.unionByName(bad_rows)


def cycle_check_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    return configured_cycle_check(clean(spark, data_dir), config(spark, data_dir))


def cycle_check_backfill(
    spark: SparkSession, data_dir: str, last_day: str = "2026-05-05", days: int = 30
) -> DataFrame:
    """The cycle check as it would have run at the end of each of ``days``
    days up to ``last_day``.

    Each series is shuffled once and checked for all its days in one task.
    """
    end = _dt.date.fromisoformat(last_day)
    return P.check_each_series(S.by_series(clean(spark, data_dir)), [end - _dt.timedelta(days=n) for n in reversed(range(days))])


# -- residual outliers ------------------------------------------------------

def _forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.stand_in_forecast(clean(spark, data_dir))


def forecast_fit_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.forecast_fit_error(_forecast(spark, data_dir))


def residual_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.residual_features(_forecast(spark, data_dir))


def _stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual features, computed once: the density operators read them many times."""
    ensure_checkpoint_dir(spark)
    return residual_features(spark, data_dir).checkpoint()


def adaptive_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.adaptive_eps(residual_features(spark, data_dir))


def residual_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _stored_features(spark, data_dir)
    return D.outlier_flags(feats, D.adaptive_eps(feats))


def outlier_flag_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric, how many density outliers people had marked as bad, and how many they missed."""
    metric = config(spark, data_dir).select("series_id", F.split_part("metric_name", F.lit("."), F.lit(1)).alias("metric"))
    marks = mask_known_anomalies(spark, data_dir).where("masked").select("series_id", "ds", "masked")
    flags = residual_outlier_flags(spark, data_dir).select("series_id", "ds", (F.col("outlier_pred") == 1).alias("flagged"))
    rows = flags.join(marks, ["series_id", "ds"], "left").join(metric, "series_id", "left")
    caught = F.count_if(F.col("flagged") & F.col("masked"))
    flagged, marked = F.count_if("flagged"), F.count_if("masked")
    return rows.groupBy("metric").agg(
        F.count("*").alias("points"), flagged.alias("flagged_cnt"), marked.alias("marked_cnt"), caught.alias("caught_cnt"),
        F.try_divide(caught, flagged).alias("precision"), F.try_divide(caught, marked).alias("recall"))


def dbscan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _stored_features(spark, data_dir)
    return D.dbscan_labels(feats, D.adaptive_eps(feats))


def campaign_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters of each campaign's days, from forecasts that were delivered with the actuals.

    The latest row of a day counts, the greater value and forecast on a tie. A
    day whose latest row lacks either is left out.
    """
    ensure_checkpoint_dir(spark)
    y, yhat = nan_to_null("y"), nan_to_null("yhat")
    rows = read_table(spark, data_dir, "campaign_forecasts").select("series_id", "ds", y.alias("y"), yhat.alias("yhat"), "loaded_at")
    # No step compares structs, so that none needs a sort, and all go by series, so that one shuffle serves them.
    arrived = F.coalesce("loaded_at", F.lit(_dt.datetime(1, 1, 1)).cast("timestamp_ntz")).alias("arrived")
    forecasts = rows.repartition("series_id").groupBy("series_id", "ds", arrived, "y").agg(F.max("yhat").alias("yhat"))
    arrivals = forecasts.groupBy("series_id", "ds", "arrived").agg(F.max_by("yhat", "y").alias("yhat"), F.max("y").alias("y"))
    latest = arrivals.groupBy("series_id", "ds").agg(F.max_by("y", "arrived").alias("y"), F.max_by("yhat", "arrived").alias("yhat"))
    feats = D.residual_features(latest.where("y is not null and yhat is not null")).checkpoint()
    return D.dbscan_labels(feats, D.adaptive_eps(feats))


def latest_point_outlier_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _stored_features(spark, data_dir)
    eps = D.adaptive_eps(feats)
    flags = D.latest_outlier_flags(feats, eps)
    return (
        feats.join(flags.select("series_id", "ds", "outlier_pred"), ["series_id", "ds"])
        .join(eps.select("series_id", "eps"), "series_id")
        .select("series_id", "ds", "y", "yhat", "y1", "delta2", "eps", "outlier_pred")
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.cluster_summary(dbscan_labels(spark, data_dir))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.silhouette_score(dbscan_labels(spark, data_dir).checkpoint())


def route_series_by_model_status(spark: SparkSession, data_dir: str, models: DataFrame | None = None) -> DataFrame:
    """Series routed to forecasting go to training (no model or an
    ``offline`` one) or to scoring (any other status).

    ``models`` holds ``(series_id, status)``; without it a stand-in status
    is derived from the last digit of the series id.
    """
    routes = monitor_triage(spark, data_dir).where(F.col("route") == "forecast")
    if models is None:
        digit = F.substring("series_id", -1, 1)
        status = (
            F.when(digit.isin("2"), "offline")
            .when(digit.isin("3", "4", "5"), "started")
            .when(digit.isin("6", "7"), "load")
            .when(digit.isin("8", "9"), "online")
        )
        models = routes.select("series_id", status.alias("status"))
    df = routes.join(models, "series_id", "left").withColumn("status", F.coalesce("status", F.lit("offline")))
    return df.select(
        "series_id", "status", F.when(F.col("status") == "offline", "train").otherwise("score").alias("action")
    )
