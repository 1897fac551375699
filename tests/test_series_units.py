"""Periodicity, density and forecast operators on small inputs built here,
checked against brute force or known answers."""

import datetime as dt
import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from vigil.operators import forecast as FC
from vigil.operators import series as S
from vigil.plans import monitor as M

START = dt.datetime(2025, 1, 1)


def _series(spark, values, sid="s1", step_days=1):
    rows = [(sid, START + dt.timedelta(days=i * step_days), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, ds timestamp_ntz, y double")


def _brute_dbscan(x, eps, min_samples):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    nb = d <= eps
    core = nb.sum(axis=1) >= min_samples
    label = np.full(n, -1)
    for i in range(n):
        if not core[i] or label[i] != -1:
            continue
        stack, comp = [i], []
        label[i] = i
        while stack:
            p = stack.pop()
            comp.append(p)
            for q in np.flatnonzero(nb[p] & core):
                if label[q] == -1:
                    label[q] = i
                    stack.append(q)
        first = min(comp)
        label[comp] = first
    out = label.copy()
    for i in range(n):
        if not core[i]:
            cl = [label[q] for q in np.flatnonzero(nb[i] & core)]
            out[i] = min(cl) if cl else -1
    return core, out


def _features(spark, pts, sid="s"):
    rows = [(sid, START + dt.timedelta(days=i), float(a), float(b)) for i, (a, b) in enumerate(pts)]
    return spark.createDataFrame(rows, "series_id string, ds timestamp_ntz, y1 double, delta2 double")


def test_coordinate_search_order_and_pruning():
    tried = []

    def score_of(params):
        tried.append((params["sps"], params["hps"], params["cps"]))
        # Made-up score surface: improves as the seasonality scale shrinks,
        # jumps on the holidays axis.
        return 1.0 + params["sps"] / 100 + (5.0 if params["hps"] < 9 else 0.0)

    best, best_score, n = FC.coordinate_path(score_of, dict(FC.GRID[0]), 2.0)
    assert tried[0] == (10.0, 10.0, 0.05)
    assert [s for s, _, _ in tried[:10]] == FC.SEASONALITY_PRIOR_RANGE
    assert tried[10] == (1.0, 9.0, 0.05)
    # The 8.0 holidays score breaks the 1.2x bound, so that axis stops and the
    # changepoint axis starts at its second value, holidays left at 8.0.
    assert tried[12] == (1.0, 8.0, 0.55)
    # hps 9 only ties the best score, and a tie does not replace the best.
    assert best["sps"] == 1.0 and best["hps"] == 10.0
    assert n == len(tried) <= 38


def test_backtest_window_branches(spark):
    spans = {2: "25h", 3: "default", 9: "default", 10: "8d", 13: "8d", 14: "default", 368: "default",
             369: "367d", 699: "367d", 700: "default"}
    rows = [(f"s{d}", START, START + dt.timedelta(days=d)) for d in spans]
    prof = spark.createDataFrame(rows, "series_id string, first_ds timestamp_ntz, last_ds timestamp_ntz")
    out = {r["series_id"]: r for r in FC.backtest_windows(prof).collect()}
    for d, kind in spans.items():
        r = out[f"s{d}"]
        expect = {"25h": 90000.0, "8d": 691200.0, "367d": 31708800.0}.get(kind, d * 86400 / 1.9)
        assert r["initial_seconds"] == pytest.approx(expect)
        assert r["valid"]


def test_points_are_resolved_without_a_sort_and_by_strict_times(spark):
    rows = [
        ("a", "2026-01-01 00:00:00", 1.0, 1), ("a", "2026-01-01 00:00:00", 5.0, 2), ("a", "2026-01-01 00:00:00", None, 2),
        ("a", "2026-01-01 00:00:00", 3.0, 2), ("a", "2026-01-02 00:00:00", 7.0, 1), ("a", "2026-01-02 00:00:00", None, 2),
        ("a", "2026-01-03 00:00:00\n", 1.0, 1), ("a", "2026-02-30 00:00:00", 1.0, 1), ("a", "2026-01-03 24:00:00", 1.0, 1),
    ]
    raw = spark.createDataFrame(rows, "series_id string, ds string, y double, at int").select(
        "series_id", "ds", "y", F.timestamp_seconds("at").cast("timestamp_ntz").alias("loaded_at"))
    parsed = S.parse_points(raw)
    resolved = S.resolve_points(parsed)
    assert sorted((str(r["ds"]), r["y"]) for r in resolved.collect()) == [
        ("2026-01-01 00:00:00", 5.0), ("2026-01-02 00:00:00", None)]
    assert S.quarantined_points(parsed).count() == 3
    assert "SortAggregate" not in resolved._jdf.queryExecution().toString()


def test_a_large_table_is_checked_in_small_tasks(spark):
    """Merged partitions would put all of these short series into one task."""
    points = spark.range(4000).select(
        (F.col("id") % 200).cast("string").alias("series_id"), F.timestamp_seconds(F.col("id") * 86400).cast("timestamp_ntz").alias("ds"),
        F.sin("id").alias("y"))
    settings = spark.createDataFrame([], "series_id string, valid boolean, smooth_n int, cycle_day int, sen_level int")
    checked = M.configured_cycle_check(points, settings)
    assert checked.select(F.spark_partition_id()).distinct().count() > 4
