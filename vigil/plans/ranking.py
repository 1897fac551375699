"""Daily search-exposure jobs over a folder of raw tables.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame. Jobs that keep a table between runs (the daily ranking,
its backfill and the share report) write below ``table`` when given, else
below a fresh folder of the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import report_dates, shift_day
from vigil.operators import exposure as ex
from vigil.session import fresh_dir
from vigil.sources import sinks
from vigil.sources.tables import read_day, read_table


def _valid(spark: SparkSession, data_dir: str, dt: str | None = None) -> DataFrame:
    return ex.valid_exposures(read_day(spark, data_dir, "search_log", dt))


def _stats(spark: SparkSession, data_dir: str, dt: str | None = None) -> DataFrame:
    return ex.exposure_stats(_valid(spark, data_dir, dt))


def log_days(spark: SparkSession, data_dir: str) -> list[str]:
    """The distinct ``dt`` values of the log, in order (one small aggregate)."""
    rows = read_table(spark, data_dir, "search_log").select("dt").distinct().collect()
    return sorted(r["dt"] for r in rows if r["dt"] is not None)


def latest_log_day(spark: SparkSession, data_dir: str) -> str:
    return read_table(spark, data_dir, "search_log").agg(F.max("dt")).first()[0]


# -- simple reports ---------------------------------------------------------

def valid_exposures(spark: SparkSession, data_dir: str, dt: str | None = None) -> DataFrame:
    """Valid impressions of one day (the latest log day when ``dt`` is None)."""
    return _valid(spark, data_dir, dt or latest_log_day(spark, data_dir))


def exposure_stats(spark: SparkSession, data_dir: str, dt: str | None = None) -> DataFrame:
    """Keyword/product statistics of one day, or of every day when ``dt`` is None."""
    return _stats(spark, data_dir, dt)


def keyword_daily_volume(spark: SparkSession, data_dir: str, min_query: int = 1000) -> DataFrame:
    return ex.keyword_daily_volume(_valid(spark, data_dir), min_query)


def keyword_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.keyword_reach_approx(_valid(spark, data_dir))


def keyword_sku_rank(spark: SparkSession, data_dir: str, min_query: int = 1000, k: int = 500) -> DataFrame:
    return ex.keyword_sku_rank(_stats(spark, data_dir), min_query, k)


def keyword_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.keyword_variants(_valid(spark, data_dir))


def sku_attribute_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.valid_sku_attributes(read_table(spark, data_dir, "sku_dim"))


def sku_picture_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.valid_sku_pictures(read_table(spark, data_dir, "sku_image"))


def sku_dim_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.sku_attribute_conflicts(read_table(spark, data_dir, "sku_dim"))


def brand_exposure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.brand_exposure_share(_stats(spark, data_dir), read_table(spark, data_dir, "sku_dim"))


def category_exposure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.category_exposure_share(_valid(spark, data_dir), read_table(spark, data_dir, "sku_dim"))


def sku_exposure_daily(spark: SparkSession, data_dir: str, min_query: int = 1000, k: int = 500) -> DataFrame:
    stats = _stats(spark, data_dir)
    return ex.sku_exposure_daily(stats, ex.keyword_sku_rank(stats, min_query, k))


def rank_change_between_days(spark: SparkSession, data_dir: str, min_query: int = 1000, k: int = 500) -> DataFrame:
    return ex.rank_change_between_days(ex.keyword_sku_rank(_stats(spark, data_dir), min_query, k))


def ranking_dropouts(spark: SparkSession, data_dir: str, min_query: int = 1000, k: int = 500) -> DataFrame:
    """Products that fell out of a keyword's ranking since the day before."""
    stats = _stats(spark, data_dir)
    days = read_table(spark, data_dir, "search_log").select("dt")
    return ex.ranking_dropouts(stats, ex.keyword_sku_rank(stats, min_query, k), days, min_query)


def ranking_history_summary(spark: SparkSession, data_dir: str, min_query: int = 1000, k: int = 500) -> DataFrame:
    return ex.ranking_history_summary(ex.keyword_sku_rank(_stats(spark, data_dir), min_query, k))


def first_exposure_per_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.first_exposure_per_view(_valid(spark, data_dir))


def exposure_share_first_view(spark: SparkSession, data_dir: str) -> DataFrame:
    first = ex.first_exposure_per_view(_valid(spark, data_dir))
    report = ex.share_report(ex.exposure_stats(first))
    return report.select("dt", "query", "sku", "expo_cnt", "sku_avg_index", "query_expo_ratio", "query_rank")


def search_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.search_log_quality(read_table(spark, data_dir, "search_log"))


def keyword_volume_series(spark: SparkSession, data_dir: str, min_total: int = 1000) -> DataFrame:
    return ex.keyword_volume_series(_valid(spark, data_dir), log_days(spark, data_dir), min_total)


# -- daily jobs that keep tables --------------------------------------------

def build_ranking_day(
    spark: SparkSession,
    data_dir: str,
    table: str,
    report_day: str,
    min_query: int = 1000,
    k: int = 500,
) -> DataFrame:
    """The ranking rows of one report day, before they are written.

    Reads only ``report_day`` of the log and of both product snapshots, and
    only the previous day of the ranking table itself.
    """
    stats = _stats(spark, data_dir, report_day)
    ranked = ex.rank_skus(ex.min_support(stats, 1, min_query), k=k)
    attributes = ex.valid_sku_attributes(read_day(spark, data_dir, "sku_dim", report_day))
    pictures = ex.valid_sku_pictures(read_day(spark, data_dir, "sku_image", report_day))
    history = sinks.read_partition(spark, table, sinks.RANKING_SCHEMA, shift_day(report_day, -1))
    return ex.attach_ranking_details(ranked, attributes, pictures, ex.previous_ranks(history), report_day)


def run_ranking_day(
    spark: SparkSession,
    data_dir: str,
    table: str,
    run_date: str,
    min_query: int = 1000,
    k: int = 500,
) -> str:
    """Compute and write the ranking of ``run_date - 1``; returns that day."""
    report_day, _ = report_dates(run_date)
    sinks.create_table(spark, table, sinks.RANKING_SCHEMA)
    day = build_ranking_day(spark, data_dir, table, report_day, min_query, k)
    sinks.overwrite_partition(day, table, report_day, sort_by=["query", "query_sku_rank"])
    return report_day


def read_ranking(spark: SparkSession, table: str, first_day: str, last_day: str) -> DataFrame:
    df = sinks.read_table(spark, table, sinks.RANKING_SCHEMA)
    return df.where((F.col("dt") >= first_day) & (F.col("dt") <= last_day)).select(*ex.RANKING_COLUMNS)


def exposure_ranking_daily(
    spark: SparkSession,
    data_dir: str,
    run_date: str | None = None,
    table: str | None = None,
    min_query: int = 1000,
    k: int = 500,
    publish_as: str | None = None,
) -> DataFrame:
    """Daily keyword ranking for ``run_date - 1`` written to ``table``.

    Without ``run_date`` the report day is the newest log day; with a new
    table the day before it is ranked first, so that the movement columns
    compare against this job's own previous output. The day is also published
    to the catalog table ``publish_as``, if one is named.
    """
    table = table or fresh_dir(spark, "exposure_ranking")
    if run_date is None:
        run_date = shift_day(latest_log_day(spark, data_dir), 1)
        report_day, prev_day = report_dates(run_date)
        if not sinks.path_exists(spark, sinks.partition_path(table, prev_day)):
            run_ranking_day(spark, data_dir, table, report_day, min_query, k)
    report_day = run_ranking_day(spark, data_dir, table, run_date, min_query, k)
    ranking = read_ranking(spark, table, report_day, report_day)
    if publish_as:
        sinks.publish_ranking_day(ranking, publish_as, report_day)
    return ranking


PROGRESS_SCHEMA = T.StructType([
    T.StructField("dt", T.StringType()), T.StructField("marked_at", T.TimestampType()), T.StructField("done", T.BooleanType())])


def _finished_days(spark: SparkSession, table: str) -> set[str]:
    progress = sinks.read_table(spark, f"{table}/_progress", PROGRESS_SCHEMA)
    latest = progress.groupBy("dt").agg(F.max_by("done", "marked_at").alias("done"))
    return {r["dt"] for r in latest.where("done").collect()}


def _mark(spark: SparkSession, table: str, days: list[str], done: bool) -> None:
    marks = spark.createDataFrame([(d,) for d in days], "dt string").select(
        "dt", F.current_timestamp().alias("marked_at"), F.lit(done).alias("done"))
    marks.coalesce(1).write.mode("append").parquet(f"{table}/_progress")


def ranking_backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    first_day: str,
    last_day: str,
    min_query: int = 1000,
    k: int = 500,
    restart_from: str | None = None,
) -> DataFrame:
    """Rank every report day of ``first_day .. last_day`` in day order.

    Each finished day is recorded in ``<table>/_progress``. A rerun resumes
    at the first unfinished day (or at ``restart_from`` when given, which may
    be earlier) and recomputes every later day, because each day's movement
    reads the day before it. Those days count as unfinished from the start, so
    a stop on the way leaves none of them stale.
    """
    days = []
    day = first_day
    while day <= last_day:
        days.append(day)
        day = shift_day(day, 1)
    done = _finished_days(spark, table)
    start = restart_from or next((d for d in days if d not in done), None)
    again = [day for day in days if start is not None and day >= start]
    if done.intersection(again):
        _mark(spark, table, again, done=False)
    for day in again:
        run_ranking_day(spark, data_dir, table, shift_day(day, 1), min_query, k)
        _mark(spark, table, [day], done=True)
    return read_ranking(spark, table, first_day, last_day)


def exposure_ranking_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
    table: str | None = None,
    min_query: int = 1000,
    k: int = 500,
    restart_from: str | None = None,
) -> DataFrame:
    """Backfill the ranking over a day range (default: every log day).

    With the same ``table`` a rerun resumes, or starts again at ``restart_from``.
    """
    if first_day is None or last_day is None:
        days = log_days(spark, data_dir)
        first_day, last_day = first_day or days[0], last_day or days[-1]
    table = table or fresh_dir(spark, "exposure_ranking")
    return ranking_backfill(spark, data_dir, table, first_day, last_day, min_query, k, restart_from)


def run_share_report_day(spark: SparkSession, data_dir: str, table: str, run_date: str) -> str:
    """Compute and write the share report of ``run_date - 1``.

    It depends only on the log, so it runs whether or not the ranking of the
    day succeeded.
    """
    report_day, _ = report_dates(run_date)
    report = ex.share_report(_stats(spark, data_dir, report_day))
    sinks.create_table(spark, table, sinks.SHARE_SCHEMA)
    sinks.overwrite_partition(report, table, report_day, sort_by=["query", "query_rank"])
    return report_day


def exposure_share_report_daily(
    spark: SparkSession,
    data_dir: str,
    run_date: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Daily share report for ``run_date - 1`` (default: the newest log day)."""
    table = table or fresh_dir(spark, "exposure_share")
    run_date = run_date or shift_day(latest_log_day(spark, data_dir), 1)
    report_day = run_share_report_day(spark, data_dir, table, run_date)
    return (
        sinks.read_table(spark, table, sinks.SHARE_SCHEMA)
        .where(F.col("dt") == report_day)
        .select("query", "sku", "expo_cnt", "sku_avg_index", "query_expo_ratio", "query_rank", "dt")
    )
