"""Monitoring settings and holiday calendars: pick the current version,
validate against the documented ranges, and set bad rows aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import parse_date_strict, parse_timestamp_strict

CONFIG_COLUMNS = [
    "series_id", "metric_name", "freq", "cycle_day", "sen_level", "smooth_n", "predict_periods",
    "calendar", "updated_at",
]


def effective_monitor_config(config: DataFrame, calendars: DataFrame) -> DataFrame:
    """Latest settings per series with the first failed range check.

    ``calendars`` is the raw holiday table; a configured calendar must name
    one of its calendars.
    """
    latest = (
        config.groupBy("series_id")
        .agg(F.max_by(F.struct(*CONFIG_COLUMNS[1:]), "updated_at").alias("c"))
        .select("series_id", "c.*")
    )
    known = calendars.select(F.col("calendar").alias("_cal")).distinct().withColumn("_known", F.lit(True))
    df = latest.join(known, latest["calendar"] == known["_cal"], "left")
    problem = (
        F.when(~F.coalesce(F.col("freq").isin("D", "M"), F.lit(False)), "freq")
        .when(F.col("cycle_day").isNull() | (F.col("cycle_day") < 1), "cycle_day")
        .when(~F.coalesce(F.col("sen_level").between(1, 99), F.lit(False)), "sen_level")
        .when(F.coalesce(F.col("smooth_n") < 1, F.lit(True)), "smooth_n")
        .when(F.coalesce(F.col("predict_periods") < 1, F.lit(True)), "predict_periods")
        .when(F.col("calendar").isNotNull() & F.col("_known").isNull(), "calendar")
    )
    return df.select(*CONFIG_COLUMNS, problem.isNull().alias("valid"), problem.alias("problem"))


def _holiday_rows(calendar: DataFrame) -> DataFrame:
    return calendar.select(
        "calendar",
        F.regexp_replace("holiday", r"^\s+|\s+$", "").alias("holiday"),
        F.col("ds").alias("ds_text"),
        parse_date_strict("ds").alias("ds"),
        "lower_window",
        "upper_window",
    ).withColumn(
        "valid",
        F.col("ds").isNotNull()
        & F.coalesce(F.col("lower_window") <= 0, F.lit(False))
        & F.coalesce(F.col("upper_window") >= 0, F.lit(False)),
    )


def valid_holiday_calendar(calendar: DataFrame) -> DataFrame:
    """One row per (calendar, trimmed holiday, date), windows widened to
    cover every valid repeat."""
    rows = _holiday_rows(calendar).where("valid")
    return rows.groupBy("calendar", "holiday", "ds").agg(
        F.min("lower_window").alias("lower_window"), F.max("upper_window").alias("upper_window")
    )


def quarantined_holidays(calendar: DataFrame) -> DataFrame:
    rows = _holiday_rows(calendar).where(~F.col("valid"))
    return rows.select(
        "calendar", "holiday", F.col("ds_text").alias("ds"), "lower_window", "upper_window",
        F.when(F.col("ds").isNull(), "unreadable ds").otherwise("bad window").alias("reason"),
    )


def mask_known_anomalies(points: DataFrame, anomaly_times: DataFrame) -> DataFrame:
    """Null ``y`` at listed bad times; rows are kept and flagged."""
    bad = (
        anomaly_times.select("series_id", parse_timestamp_strict("ds").alias("ds"))
        .where(F.col("ds").isNotNull())
        .distinct()
        .withColumn("masked", F.lit(True))
    )
    return points.join(bad, ["series_id", "ds"], "left").select(
        "series_id",
        "ds",
        F.when(F.col("masked").isNull(), F.col("y")).alias("y"),
        F.coalesce("masked", F.lit(False)).alias("masked"),
    )
