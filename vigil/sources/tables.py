"""Explicit schemas and readers for the raw input tables.

Every table is read with a declared schema, so a dirty file cannot change a
column's type and the parquet reader only decodes the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEARCH_LOG = T.StructType([
    T.StructField("dt", T.StringType()),
    T.StructField("pvid", T.StringType()),
    T.StructField("request_time", T.TimestampNTZType()),
    T.StructField("key_word", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("index", T.IntegerType()),
    T.StructField("dim_type", T.StringType()),
    T.StructField("source", T.IntegerType()),
    T.StructField("cheat_tag", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("true_expo", T.IntegerType()),
    T.StructField("sort_type", T.StringType()),
])

SKU_DIM = T.StructType([
    T.StructField("item_sku_id", T.StringType()),
    T.StructField("shop_id", T.StringType()),
    T.StructField("major_supp_brevity_code", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("brand_code", T.StringType()),
    T.StructField("brand_name_full", T.StringType()),
    T.StructField("item_first_cate_name", T.StringType()),
    T.StructField("item_second_cate_name", T.StringType()),
    T.StructField("item_third_cate_name", T.StringType()),
    T.StructField("sku_valid_flag", T.IntegerType()),
    T.StructField("dt", T.StringType()),
])

SKU_IMAGE = T.StructType([
    T.StructField("item_sku_id", T.StringType()),
    T.StructField("square_pic_path", T.StringType()),
    T.StructField("sku_valid_flag", T.IntegerType()),
    T.StructField("dt", T.StringType()),
])

METRIC_POINTS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("ds", T.StringType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

MONITOR_CONFIG = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("freq", T.StringType()),
    T.StructField("cycle_day", T.IntegerType()),
    T.StructField("sen_level", T.IntegerType()),
    T.StructField("smooth_n", T.IntegerType()),
    T.StructField("predict_periods", T.IntegerType()),
    T.StructField("calendar", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("calendar", T.StringType()),
    T.StructField("holiday", T.StringType()),
    T.StructField("ds", T.StringType()),
    T.StructField("lower_window", T.IntegerType()),
    T.StructField("upper_window", T.IntegerType()),
])

ANOMALY_TIMES = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("ds", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("marked_at", T.TimestampNTZType()),
])

CAMPAIGN_FORECASTS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("ds", T.TimestampNTZType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "search_log": SEARCH_LOG,
    "sku_dim": SKU_DIM,
    "sku_image": SKU_IMAGE,
    "metric_points": METRIC_POINTS,
    "monitor_config": MONITOR_CONFIG,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "anomaly_times": ANOMALY_TIMES,
    "campaign_forecasts": CAMPAIGN_FORECASTS,
}

BATCH_BYTES = 2 * 1024**3  # of a stream's files


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """One raw table as a file stream, in file order; it may be one file, several, or a folder of part files.

    A batch takes in the files that have arrived, up to about ``BATCH_BYTES`` or to
    ``files_per_batch`` files. What a batch updates costs as much for a small one, so
    a backlog of many small files is not taken in one by one.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(SCHEMAS[name]).option(*limit).parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def scan_partition(df: DataFrame, dt: str | None) -> DataFrame:
    """Keep one day of a day-partitioned table; ``None`` keeps every day.

    The literal comparison reaches the scan as a pushed filter (or as
    partition pruning on a ``dt=`` folder layout).
    """
    if dt is None:
        return df
    return df.where(F.col("dt") == F.lit(dt))


def read_day(spark: SparkSession, data_dir: str, name: str, dt: str | None) -> DataFrame:
    return scan_partition(read_table(spark, data_dir, name), dt)
