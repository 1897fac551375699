"""Jobs that keep tables: reruns replace, backfills resume, streams settle
to the batch result."""

import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from vigil.operators import exposure as ex
from vigil.plans import ranking as R
from vigil.streaming import exposure as SE
from vigil.plans import monitor as M

SMALL = {"min_query": 3, "k": 5}


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_daily_ranking_rerun_replaces_its_day(spark, sf001, work_dir):
    table = f"{work_dir}/ranking"
    first = _rows(R.exposure_ranking_daily(spark, sf001, table=table, **SMALL))
    again = _rows(R.exposure_ranking_daily(spark, sf001, table=table, **SMALL))
    assert first == again and first
    assert any(r[13] is not None for r in first)


def test_backfill_resumes_to_the_same_rows(spark, sf001, work_dir):
    days = R.log_days(spark, sf001)
    full = _rows(R.ranking_backfill(spark, sf001, f"{work_dir}/a", days[0], days[-1], **SMALL))
    partial_table = f"{work_dir}/b"
    R.ranking_backfill(spark, sf001, partial_table, days[0], days[3], **SMALL)
    resumed = _rows(R.ranking_backfill(spark, sf001, partial_table, days[0], days[-1], **SMALL))
    assert full == resumed
    from_earlier = _rows(R.ranking_backfill(spark, sf001, partial_table, days[0], days[-1],
                                            restart_from=days[1], **SMALL))
    assert full == from_earlier


def test_share_stream_equals_batch_and_survives_restart(spark, sf001, work_dir):
    out = f"{work_dir}/share"
    streamed = _rows(SE.exposure_share_streaming(spark, sf001, out=out))
    again = _rows(SE.exposure_share_streaming(spark, sf001, out=out))
    stats = R.exposure_stats(spark, sf001)
    batch = ex.share_report(stats).select(
        "dt", "query", "sku", "expo_cnt", "sku_avg_index", "query_expo_ratio", "query_rank"
    )
    assert streamed == _rows(batch) == again


def test_ranking_stream_equals_backfill(spark, sf001, work_dir):
    days = R.log_days(spark, sf001)
    streamed = _rows(SE.exposure_ranking_streaming(spark, sf001, out=f"{work_dir}/rs", **SMALL))
    batch = _rows(R.ranking_backfill(spark, sf001, f"{work_dir}/rb", days[0], days[-1], **SMALL))
    assert streamed == batch


@pytest.mark.parametrize("folder", ["odd"])
def test_ingest_quarantines_unreadable_times(spark, data_root, folder, work_dir):
    M.ingest_metric_points(spark, f"{data_root}/{folder}", out_dir=work_dir)
    bad = spark.read.parquet(f"{work_dir}/quarantine").collect()
    assert bad and all(r["ds"] is None or len(r["ds"]) != 19 or "T" in r["ds"] or "/" in r["ds"] for r in bad)


def test_rows_that_differ_in_nulls_are_no_repeats(spark, sf001):
    log = spark.read.parquet(f"{sf001}/search_log.parquet").limit(1)
    null, word = F.lit(None).cast("string"), F.lit("a")
    one = log.withColumns({"key_word": null, "sku": word})
    other = log.withColumns({"key_word": word, "sku": null})
    no_tags = other.withColumn("cheat_tag", F.lit(None).cast("map<string,int>"))
    empty = other.withColumn("cheat_tag", F.create_map().cast("map<string,int>"))
    found = ex.search_log_quality(one.union(one).union(other).union(no_tags).union(empty)).first()
    assert (found["rows"], found["repeated_rows"]) == (5, 1)


def test_a_batch_of_the_log_is_read_once(spark, work_dir):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [("2026-01-01", "tea", "s1", 1), ("2026-01-01", "tea", "s1", 4), ("2026-01-02", None, None, None)]
    batch = spark.createDataFrame(rows, "dt string, query string, sku string, index int")
    assert SE.write_partials(batch.mapInArrow(count, batch.schema), work_dir, 0) == ["2026-01-01", "2026-01-02"]
    assert read.value == len(rows)
    found = SE.day_stats(spark, work_dir, "2026-01-01").collect()
    assert [(r["sku"], r["expo_cnt"], r["sku_avg_index"]) for r in found] == [("s1", 2, 2.5)]
    assert SE.day_stats(spark, work_dir, "2026-01-02").count() == 0
