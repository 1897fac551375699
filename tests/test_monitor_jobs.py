"""Monitor jobs without reference SQL, against plain Python or made-up series."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import types as T

from tests.compare import normalize
from vigil.operators import exposure as E
from vigil.operators import forecast as FC
from vigil.operators import series as S
from vigil.plans import forecasting as FP
from vigil.plans import monitor as M

START = dt.datetime(2026, 1, 1)


def rows_of(df):
    return normalize([tuple(r) for r in df.collect()])


def points(spark, series):
    rows = [(s, START + dt.timedelta(days=d), float(v)) for s, values in series.items() for d, v in values]
    return spark.createDataFrame(rows, "series_id string, ds timestamp_ntz, y double")


def test_gaps_count_missing_steps_and_the_longest_outage(spark):
    days = points(spark, {"a": [(d, 1) for d in (0, 1, 2, 5, 6, 8, 8.5, 9)], "b": [(3, 1)]})
    months = spark.createDataFrame([("m", dt.datetime(2026, *d), 1.0) for d in ((1, 31), (2, 28), (5, 31), (6, 15), (6, 30))], days.schema)
    freq = spark.createDataFrame([("a", "D"), ("m", "M")], "series_id string, freq string")
    found = {r["series_id"]: tuple(r)[1:] for r in S.series_gaps(days.union(months), freq).collect()}
    assert found == {"a": ("D", 10, 7, 3, 2, 1), "b": ("D", 1, 1, 0, 0, 0), "m": ("M", 6, 4, 2, 2, 1)}


def test_dominant_periods_are_the_five_strongest_powers(spark, sf001):
    powers = defaultdict(list)
    for r in M.periodogram(spark, sf001).collect():
        powers[r["series_id"]].append((r["power"], r["k"], r["period"]))
    found = defaultdict(dict)
    for r in M.dominant_periods(spark, sf001).collect():
        found[r["series_id"]][r["peak"]] = (r["power"], r["k"], r["c"])
    assert found
    for series, rows in powers.items():
        strongest = sorted({power for power, _, _ in rows}, reverse=True)[:5]
        for peak, power in enumerate(strongest, 1):
            k, period = min((k, period) for p, k, period in rows if p == power)
            assert found[series][peak] == (power, k, (round(period) if peak == 1 else period) + 1)
        assert len(found[series]) == len(strongest)


def test_cluster_summary_counts_labels(spark, sf001):
    labels = defaultdict(list)
    for r in M.dbscan_labels(spark, sf001).collect():
        labels[r["series_id"]].append(r["cluster"])
    found = {r["series_id"]: (r["points"], r["noise_ratio"], r["n_clusters"]) for r in M.cluster_summary(spark, sf001).collect()}
    assert found == {s: (len(c), c.count(-1) / len(c), len(set(c) - {-1})) for s, c in labels.items()} != {}


def test_tuned_models_are_stored_once_and_refreshed(spark, work_dir, sf001):
    due = M.monitor_triage(spark, sf001).where("route = 'forecast'").select("series_id").orderBy("series_id").limit(2).cache()
    table = f"{work_dir}/models"
    trained = {r["series_id"]: r for r in FP.train_forecast_models(spark, sf001, table, due).collect()}
    _, _, train, _ = FP._inputs(spark, sf001)
    grid = FC.grid_search(train.join(due, "series_id", "left_semi")).collect()
    assert {r["series_id"] for r in grid} == set(trained) != set()
    for r in grid:
        model = trained[r["series_id"]]
        assert model["status"] == "started" and 1 <= model["searched"] <= 38
        assert r["score"] is None or model["score"] <= r["score"] + 1e-12
    refreshed = FP.refresh_forecast_models(spark, sf001, table).collect()
    assert {r["series_id"] for r in refreshed} == set(trained)
    assert all(r["sps"] == trained[r["series_id"]]["sps"] for r in refreshed)
    assert FP.load_models(spark, table).count() == len(trained)


def test_campaign_labels_equal_plain_clustering(spark, odd):
    """Every campaign clustered point by point; the latest row of a day counts."""
    rows = spark.read.parquet(f"{odd}/campaign_forecasts.parquet").toPandas()
    null = lambda v: (False, 0.0) if v is None or math.isnan(v) else (True, v)
    latest = {}
    for r in rows.itertuples():
        key, order = (r.series_id, r.ds), (r.loaded_at, null(r.y), null(r.yhat))
        latest[key] = max(latest.get(key, order), order)
    series = defaultdict(list)
    for (s, ds), (_, (has_y, y), (has_yhat, yhat)) in sorted(latest.items()):
        if has_y and has_yhat:
            series[s].append((ds, y, yhat))
    expected = {}
    for s, days in series.items():
        y, yhat = np.array([d[1:] for d in days]).T
        scale = 100 if np.mean(np.abs(y)) < 1 else 1
        a, b = y * scale, ((y - yhat) * scale) ** 2
        near = np.sqrt((a[:, None] - a) ** 2 + (b[:, None] - b) ** 2) <= abs(np.percentile(b, 95))
        core, label = near.sum(axis=1) >= 10, np.full(len(a), -1)
        for i in np.flatnonzero(core):
            todo = [i] if label[i] < 0 else []
            while todo:
                j = todo.pop()
                if label[j] < 0:
                    label[j] = i
                    todo += np.flatnonzero(near[j] & core).tolist()
        for i in np.flatnonzero(~core):
            around = label[near[i] & core]
            label[i] = around.min() if len(around) else -1
        expected |= {(s, d[0]): int(v) for d, v in zip(days, label)}
    found = {(r["series_id"], r["ds"]): r["cluster"] for r in M.campaign_labels(spark, odd).collect()}
    assert found == expected and len(set(expected.values())) > 1


def test_a_null_product_finds_its_earlier_rank(spark):
    ranks = spark.createDataFrame([("2026-05-01", "q", None, 2), ("2026-05-02", "q", None, 1), ("2026-05-02", "q", "a", 2)],
                                  "dt string, query string, sku string, query_sku_rank int")
    found = {(r["dt"], r["sku"]): r["rank_change"] for r in E.rank_change_between_days(ranks).collect()}
    assert found == {("2026-05-01", None): None, ("2026-05-02", None): 1, ("2026-05-02", "a"): None}
