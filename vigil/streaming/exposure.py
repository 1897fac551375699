"""Exposure reports kept current from the impression log read as a stream.

Each micro-batch is reduced to per-(dt, query, sku) partial counts, written
to ``<state>/partials/batch=<id>`` in overwrite mode: a batch replayed after
a failure replaces its own partials, so rows are never counted twice, and
the stream's checkpoint makes a restart resume after the last committed
batch. Every day a batch touches is then rebuilt from all partials of that
day and its report partition replaced. Partials hold one row per keyword
and product per batch, so state stays on shared storage, not in executor
memory, however many days the stream covers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import normalize_query, shift_day
from vigil.operators import exposure as ex
from vigil.session import fresh_dir
from vigil.sources import sinks
from vigil.sources.tables import read_day, stream_table

PARTIAL_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("idx_sum", T.LongType()),
    T.StructField("idx_cnt", T.LongType()),
    T.StructField("dt", T.StringType()),
])


def log_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> DataFrame:
    """The log as a stream of what is counted: ``dt, query, sku, index``.

    A batch is handed over as finished rows, from which no column can be left out
    any more, so this is done here. Rows that do not count keep only their day.
    """
    log = stream_table(spark, data_dir, "search_log", files_per_batch).where("dt is not null")
    counted = F.when(ex.valid_exposure_condition(), F.struct(normalize_query("key_word").alias("query"), "sku", "index"))
    return log.select("dt", counted.alias("c")).select("dt", "c.*")


def write_partials(batch: DataFrame, state: str, batch_id: int) -> list[str]:
    """Store one batch's partial counts; returns the days it touched.

    A day also has a row of count 0 for its rows that do not count, so that the
    batch is read once and the days are those of the stored folders.
    """
    path = f"{state}/partials/batch={batch_id}"
    parts = batch.groupBy("dt", "query", "sku").agg(
        F.count("query").alias("cnt"),
        F.sum(F.col("index").cast("long")).alias("idx_sum"),
        F.count("index").alias("idx_cnt"),
    )
    parts.write.mode("overwrite").partitionBy("dt").parquet(path)
    days = batch.sparkSession.read.schema(PARTIAL_SCHEMA).parquet(path).select("dt").distinct()
    return sorted(r["dt"] for r in days.collect())


def day_stats(spark: SparkSession, state: str, dt: str) -> DataFrame:
    """Exposure statistics of one day merged from every batch's partials."""
    data_schema = T.StructType([f for f in PARTIAL_SCHEMA.fields if f.name != "dt"])
    try:
        parts = spark.read.schema(data_schema).parquet(f"{state}/partials/batch=*/dt={dt}")
    except AnalysisException as error:
        if not sinks.is_missing(error):
            raise
        parts = spark.createDataFrame([], data_schema)
    merged = parts.where("cnt > 0").groupBy("query", "sku").agg(
        F.sum("cnt").alias("expo_cnt"),
        (F.sum("idx_sum") / F.sum("idx_cnt")).alias("sku_avg_index"),
    ).withColumn("dt", F.lit(dt))
    return merged.join(ex.keyword_totals(merged), ["dt", "query"]).select(
        "dt", "query", "sku", "expo_cnt", "sku_avg_index", "query_expo"
    )


def exposure_share_streaming(
    spark: SparkSession, data_dir: str, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Share report per log day, updated batch by batch from the stream.

    ``out`` holds the report table (``<out>/report``), the partials and the
    stream checkpoint; rerunning with the same ``out`` resumes.
    """
    out = out or fresh_dir(spark, "share_stream")
    state, table = f"{out}/state", f"{out}/report"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        for dt in write_partials(batch, state, batch_id):
            report = ex.share_report(day_stats(spark, state, dt))
            sinks.overwrite_partition(report, table, dt, sort_by=["query", "query_rank"])

    query = (
        log_stream(spark, data_dir, files_per_batch).writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sinks.read_table(spark, table, sinks.SHARE_SCHEMA).select(
        "dt", "query", "sku", "expo_cnt", "sku_avg_index", "query_expo_ratio", "query_rank"
    )


def exposure_ranking_streaming(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    min_query: int = 1000,
    k: int = 500,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Daily keyword ranking kept current from the stream.

    After each batch, the touched days and every later known day are
    re-ranked in increasing order, because each day's movement reads the
    settled ranking of the day before. Product snapshots are read for the
    day being ranked only.
    """
    out = out or fresh_dir(spark, "ranking_stream")
    state, table = f"{out}/state", f"{out}/ranking"
    sinks.create_table(spark, table, sinks.RANKING_SCHEMA)

    def known_days() -> list[str]:
        try:
            rows = spark.read.format("binaryFile").load(f"{state}/partials/batch=*/dt=*").select(
                F.regexp_extract("path", r"dt=([0-9-]+)", 1).alias("dt")
            ).distinct().collect()
        except AnalysisException as error:
            if not sinks.is_missing(error):
                raise
            return []
        return sorted(r["dt"] for r in rows)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        touched = write_partials(batch, state, batch_id)
        if not touched:
            return
        for dt in [d for d in known_days() if d >= touched[0]]:
            stats = day_stats(spark, state, dt)
            ranked = ex.rank_skus(ex.min_support(stats, 1, min_query), k=k)
            attrs = ex.valid_sku_attributes(read_day(spark, data_dir, "sku_dim", dt))
            pics = ex.valid_sku_pictures(read_day(spark, data_dir, "sku_image", dt))
            history = sinks.read_partition(spark, table, sinks.RANKING_SCHEMA, shift_day(dt, -1))
            day = ex.attach_ranking_details(ranked, attrs, pics, ex.previous_ranks(history), dt)
            sinks.overwrite_partition(day, table, dt, sort_by=["query", "query_sku_rank"])

    query = (
        log_stream(spark, data_dir, files_per_batch).writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sinks.read_table(spark, table, sinks.RANKING_SCHEMA).select(*ex.RANKING_COLUMNS)
