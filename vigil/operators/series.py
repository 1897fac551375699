"""Metric-series operators: ingest, profile, smoothing, detrending, the
sensitivity check and series housekeeping.

Every operator is keyed: ``keys`` names the columns that identify one series
(``series_id`` by default, plus e.g. a variant or as-of column), and all
series are handled in one job. Windows partition by the keys, so a series
is one task; the number of series, not their length, carries the scale.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import nan_to_null, parse_timestamp_strict

KEYS = ("series_id",)


def _w(keys) -> Window:
    return Window.partitionBy(*keys)


def _wo(keys) -> Window:
    return Window.partitionBy(*keys).orderBy("ds")


def deal_out(df: DataFrame, *by: str) -> DataFrame:
    """Spread rows over a fixed number of tasks, those with equal ``by`` to the same one.

    Partitions are not merged by their size, so a few rows that take long are still
    spread, and many tasks share the memory that a large table needs. There is one
    partition more than joins make: Spark drops a repartition that repeats theirs, and
    merges what is left to a few tasks.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(tasks + 1, *by)


def by_series(df: DataFrame) -> DataFrame:
    """Deal whole series out to all tasks. Grouping by series (and more) needs no further shuffle."""
    return deal_out(df, "series_id")


# -- ingest -----------------------------------------------------------------

def parse_points(raw: DataFrame) -> DataFrame:
    """Raw rows with ``ds_text`` kept, ``ds`` parsed strictly and NaN ``y``
    made NULL."""
    return raw.select(
        "series_id",
        F.col("ds").alias("ds_text"),
        parse_timestamp_strict("ds").alias("ds"),
        nan_to_null("y").alias("y"),
        "loaded_at",
    )


def resolve_points(parsed: DataFrame) -> DataFrame:
    """One row per (series_id, ds): the latest arrival, the greater ``y`` on
    a tie with NULL losing. One shuffle serves both aggregates, and as neither
    compares structs, they need no sort."""
    dealt = deal_out(parsed.where(F.col("ds").isNotNull()), "series_id", "ds")
    arrivals = dealt.groupBy("series_id", "ds", "loaded_at").agg(F.max("y").alias("y"))
    arrived = F.coalesce("loaded_at", F.lit(datetime.datetime(1, 1, 1)).cast("timestamp_ntz"))
    return arrivals.groupBy("series_id", "ds").agg(
        F.max_by("y", arrived).alias("y"), F.max("loaded_at").alias("loaded_at"))


def quarantined_points(parsed: DataFrame) -> DataFrame:
    """Rows whose time text is not ``yyyy-MM-dd HH:mm:ss``, raw text kept."""
    return parsed.where(F.col("ds").isNull()).select(
        "series_id", F.col("ds_text").alias("ds"), "y", "loaded_at",
        F.lit("unreadable ds").alias("reason"),
    )


def clean_points(points: DataFrame) -> DataFrame:
    """Observations usable for analysis: resolved rows with a value."""
    return points.where(F.col("y").isNotNull()).select("series_id", "ds", "y")


def conflicting_points(parsed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Accepted keys that arrived with more than one distinct value (NULL
    and NaN counting as one value)."""
    groups = (
        parsed.where(F.col("ds").isNotNull())
        .groupBy("series_id", "ds")
        .agg(
            (F.count_distinct("y") + F.max(F.col("y").isNull().cast("int"))).alias("values"),
            F.count(F.lit(1)).alias("rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("values") >= 2)
    )
    kept = resolved.select("series_id", "ds", F.col("y").alias("kept_y"))
    return groups.join(kept, ["series_id", "ds"], "left").select(
        "series_id", "ds", F.col("values").cast("long"), "rows", "first_loaded_at", "last_loaded_at", "kept_y"
    )


# -- profiles ---------------------------------------------------------------

def series_profile(points: DataFrame) -> DataFrame:
    """Time range, span, counts, last step and mean absolute level."""
    with_prev = points.withColumn("prev_ds", F.lag("ds").over(_wo(KEYS)))
    return with_prev.groupBy("series_id").agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.floor(
            (F.unix_micros(F.max("ds").cast("timestamp")) - F.unix_micros(F.min("ds").cast("timestamp")))
            / F.lit(86_400_000_000)
        ).alias("span_days"),
        F.count(F.lit(1)).alias("points"),
        F.count("y").alias("valid_points"),
        (F.max_by(F.unix_seconds(F.col("ds").cast("timestamp")) - F.unix_seconds(F.col("prev_ds").cast("timestamp")),
                  "ds")).alias("last_step_seconds"),
        F.avg(F.abs("y")).alias("mean_abs_y"),
    ).withColumn("ratio_like", F.col("mean_abs_y") < 1)


# -- smoothing and trend ----------------------------------------------------

def moving_average(points: DataFrame, window: int | str = 5, keys=KEYS, max_window: int | None = None) -> DataFrame:
    """Trailing mean over full windows only: ``sma`` at positions
    ``t >= N-1``. ``window`` is an int, or the name of a per-series column
    whose largest value is ``max_window``. A width of 1 means no smoothing."""
    w = _wo(keys)
    df = points.withColumn("t", (F.row_number().over(w) - 1).cast("long"))
    if isinstance(window, int):
        n_col: Column = F.lit(max(window, 1))
        sma = F.avg("y").over(w.rowsBetween(-(max(window, 1) - 1), 0))
    else:
        n_col = F.greatest(F.col(window), F.lit(1))
        frame = F.collect_list("y").over(w.rowsBetween(-(max(max_window or 1, 1) - 1), 0))
        last_n = F.slice(frame, -n_col, n_col)
        sma = F.aggregate(last_n, F.lit(0.0), lambda acc, v: acc + v) / n_col
    return df.withColumn("sma", sma).where(F.col("t") >= n_col - 1)


def detrend(smoothed: DataFrame, keys=KEYS) -> DataFrame:
    """Remove the least-squares slope of ``sma`` on ``t`` (intercept kept).
    Series with fewer than two smoothed rows are dropped."""
    w = _w(keys)
    return (
        smoothed.withColumn("slope", F.regr_slope("sma", "t").over(w))
        .withColumn("rows", F.count(F.lit(1)).over(w))
        .where(F.col("rows") >= 2)
        .withColumn("detrended", F.col("sma") - F.col("slope") * F.col("t"))
        .drop("rows")
    )


# -- sensitivity ------------------------------------------------------------

def _percentile_levels() -> Column:
    return F.array(*[F.lit(p / 100.0) for p in range(1, 100)])


def sensitivity(
    points: DataFrame,
    cycle_day: int | str = 365,
    sen_level: int | str = 90,
    keys=KEYS,
) -> DataFrame:
    """Newest seasonal difference against a percentile of one-step changes.

    ``cycle_day`` and ``sen_level`` are ints or per-series column names. The
    percentile is exact and interpolated; for per-series levels every
    percentile 1..99 is computed from the same buffer and the configured one
    is picked.
    """
    wo = _wo(keys)
    w = _w(keys)
    cyc = F.lit(cycle_day) if isinstance(cycle_day, int) else F.col(cycle_day)
    df = (
        points.withColumn("t", F.row_number().over(wo) - 1)
        .withColumn("step", F.abs(F.col("y") - F.lag("y").over(wo)))
        .withColumn("max_ds", F.max("ds").over(w))
    )
    in_cycle = (F.col("ds") > F.col("max_ds") - F.make_dt_interval(cyc)) & (F.col("ds") <= F.col("max_ds"))
    if isinstance(sen_level, int):
        pct = F.percentile("step", sen_level / 100.0)
        threshold = F.col("pct")
        extra = []
    else:
        pct = F.percentile("step", _percentile_levels())
        threshold = F.element_at(F.col("pct"), F.col("level"))
        extra = [F.first(sen_level).alias("level")]
    summary = df.groupBy(*keys).agg(
        F.max("ds").alias("ds"),
        F.max_by("y", "ds").alias("y"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(in_cycle).alias("periods_cycle"),
        pct.alias("pct"),
        *extra,
    )
    # The value ``periods_cycle`` steps before the newest one, found by a join
    # on position (``lag`` only takes a constant offset).
    back = df.select(*keys, F.col("t").alias("back_t"), F.col("y").alias("y_back"))
    out = (
        summary.withColumn("back_t", F.col("n") - 1 - F.col("periods_cycle"))
        .join(back, [*keys, "back_t"], "left")
        .withColumn("sen_threshold", threshold)
        .withColumn("diff_cycle", F.when(F.col("periods_cycle") < F.col("n"), F.col("y") - F.col("y_back")))
    )
    return out.select(
        *keys, "ds", "y", F.col("periods_cycle").cast("long"), "diff_cycle", "sen_threshold",
        _sen_flag().alias("sen_anomaly"),
    )


def _sen_flag() -> Column:
    return (
        F.when(F.col("diff_cycle").isNotNull() & (F.abs("diff_cycle") > F.col("sen_threshold")), 1)
        .otherwise(0)
        .cast("int")
    )


def sensitivity_approx(points: DataFrame, cycle_day: int = 365, sen_level: int = 90, keys=KEYS,
                       accuracy: int = 100_000) -> DataFrame:
    """As :func:`sensitivity`, with the threshold from ``percentile_approx``:
    a bounded-memory sketch whose rank error is ``1/accuracy``, for very long
    series.

    One sketch gives a fine ladder of percentiles. The threshold is
    interpolated between the two steps that hold the values on either side of
    the wanted rank, so that short series, too, come close to the exact one.
    """
    exact = sensitivity(points, cycle_day, sen_level, keys).drop("sen_threshold", "sen_anomaly")
    wo = _wo(keys)
    steps = points.withColumn("step", F.abs(F.col("y") - F.lag("y").over(wo)))
    ladder = 400
    sketch = steps.groupBy(*keys).agg(
        F.percentile_approx("step", [i / ladder for i in range(ladder + 1)], accuracy).alias("q"), F.count("step").alias("n"))
    rank = F.lit(sen_level / 100.0) * (F.col("n") - 1)  # from 0
    value = lambda r: F.element_at("q", (F.floor((r + 1) * ladder / F.col("n")) + 1).cast("int"))
    low, high = F.floor(rank), F.least(F.floor(rank) + 1, F.col("n") - 1)
    approx = sketch.where("n > 0").select(
        *keys, (value(low) + (rank - low) * (value(high) - value(low))).alias("sen_threshold"))
    return exact.join(approx, list(keys), "left").select(
        *keys, "ds", "y", "periods_cycle", "diff_cycle", "sen_threshold", _sen_flag().alias("sen_anomaly")
    )


# -- housekeeping -----------------------------------------------------------

def month_end(ts: Column) -> Column:
    return F.to_timestamp_ntz(F.date_format(F.last_day(ts), "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))


def series_gaps(points: DataFrame, freq: DataFrame) -> DataFrame:
    """Missing grid steps between the first and last observation.

    The grid is daily at the first observation's time of day, or month ends.
    Positions on the grid are computed arithmetically (days or months since
    the first grid point), so no grid rows are materialised: missing steps
    and the longest outage come from gaps between consecutive on-grid rows.
    """
    df = points.join(freq, "series_id", "left").withColumn("freq", F.coalesce("freq", F.lit("D")))
    w = _w(KEYS)
    df = df.withColumn("first_ds", F.min("ds").over(w)).withColumn("last_ds", F.max("ds").over(w))
    micros = F.unix_micros(F.col("ds").cast("timestamp")) - F.unix_micros(F.col("first_ds").cast("timestamp"))
    day_us = F.lit(86_400_000_000)
    first_me = month_end(F.col("first_ds"))
    on_grid_d = (micros % day_us) == 0
    on_grid_m = F.col("ds") == month_end(F.col("ds"))
    pos_d = micros / day_us
    pos_m = F.months_between(F.last_day("ds"), F.last_day(first_me)).cast("long") - F.when(
        F.col("first_ds") > first_me, 1
    ).otherwise(0)
    df = df.withColumn("on_grid", F.when(F.col("freq") == "M", on_grid_m).otherwise(on_grid_d)).withColumn(
        "pos", F.when(F.col("freq") == "M", pos_m).otherwise(pos_d).cast("long")
    )
    # Grid size: daily steps whose time fits before the last observation; the
    # month ends between the first and last observation.
    span_us = F.unix_micros(F.col("last_ds").cast("timestamp")) - F.unix_micros(F.col("first_ds").cast("timestamp"))
    exp_d = F.floor(span_us / day_us) + 1
    start_me = F.when(F.col("first_ds") <= first_me, first_me).otherwise(month_end(F.add_months(first_me, 1)))
    exp_m = F.greatest(
        F.months_between(F.last_day("last_ds"), F.last_day(start_me)).cast("long")
        + F.when(F.col("last_ds") >= month_end(F.col("last_ds")), 1).otherwise(0),
        F.lit(0),
    )
    df = df.withColumn("expected", F.when(F.col("freq") == "M", exp_m).otherwise(exp_d).cast("long"))
    grid = df.where("on_grid").withColumn("prev_pos", F.lag("pos").over(_wo(KEYS).orderBy("pos")))
    grid = grid.withColumn("gap_before", F.coalesce(F.col("pos") - F.col("prev_pos") - 1, F.col("pos")))
    on = grid.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("present_steps"),
        F.max("gap_before").alias("max_inner_gap"),
        F.max("pos").alias("max_pos"),
    )
    base = df.groupBy("series_id").agg(
        F.first("freq").alias("freq"),
        F.max("expected").alias("expected_steps"),
        F.count_if(~F.col("on_grid")).alias("off_grid_points"),
    )
    out = base.join(on, "series_id", "left").withColumn("present_steps", F.coalesce("present_steps", F.lit(0)))
    tail_gap = F.col("expected_steps") - 1 - F.col("max_pos")
    longest = F.greatest(
        F.coalesce("max_inner_gap", F.lit(0)),
        F.coalesce(tail_gap, F.col("expected_steps")),
        F.lit(0),
    )
    return out.select(
        "series_id", "freq", F.col("expected_steps").cast("long"),
        F.col("present_steps").cast("long"),
        (F.col("expected_steps") - F.col("present_steps")).cast("long").alias("missing_steps"),
        longest.cast("long").alias("longest_gap_steps"),
        F.col("off_grid_points").cast("long"),
    )


def unfit_series(points: DataFrame, freq: DataFrame, as_of: str = "2026-05-05 00:00:00") -> DataFrame:
    """Series that are too short, constant, or no longer updated."""
    as_of_ts = F.to_timestamp_ntz(F.lit(as_of))
    ids = points.select("series_id").distinct()
    valid = points.where(F.col("y").isNotNull())
    stats = valid.groupBy("series_id").agg(
        F.max("ds").alias("last_ds"),
        F.count(F.lit(1)).alias("points"),
        (F.min("y") == F.max("y")).alias("is_constant"),
    )
    df = (
        ids.join(stats, "series_id", "left")
        .join(freq, "series_id", "left")
        .withColumn("freq", F.coalesce("freq", F.lit("D")))
        .withColumn("points", F.coalesce("points", F.lit(0)))
    )
    last_me = F.when(as_of_ts >= month_end(as_of_ts), month_end(as_of_ts)).otherwise(
        month_end(F.add_months(as_of_ts, -1))
    )
    stale = F.when(F.col("freq") == "M", F.col("last_ds") < last_me).otherwise(F.col("last_ds") < as_of_ts)
    df = df.select(
        "series_id", "freq", "last_ds", F.col("points").cast("long"),
        (F.col("points") < 15).alias("is_short"),
        F.coalesce(F.col("is_constant"), F.lit(False)).alias("is_constant"),
        F.coalesce(stale, F.lit(False)).alias("is_stale"),
    )
    return df.where(F.col("is_short") | F.col("is_constant") | F.col("is_stale"))
