"""The forecast model's optimum, the scores of settings, and the monitor's stored verdicts."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from vigil.operators import forecast as FC
from vigil.plans import forecasting as FP
from vigil.plans import monitor as M


def plain_columns(days, names, hol):
    """Season and holiday columns, written out term by term."""
    seasons = [f(2 * math.pi * i * days / period) for period, order in ((365.25, 10), (7, 3), (1, 4))
               for i in range(1, order + 1) for f in (np.sin, np.cos)]
    return np.column_stack(seasons + [[float(name in (keys or [])) for keys in hol] for name in names])


def test_exact_forecast_meets_the_optimality_conditions(spark, sf001):
    """A series' forecast, projected on the model's columns, leaves no condition violated."""
    found = FP.forecast_series_exact(spark, sf001).toPandas()
    clean = M.clean(spark, sf001).toPandas()
    cfg = FP.settings(spark, sf001)
    hol = FC.holiday_keys(FC.holiday_features(M.clean(spark, sf001), cfg, FP.holidays(spark, sf001))).toPandas()
    assert len(found) == FP.future_spine(spark, sf001).count() and found["yhat"].notna().any()
    for series in sorted(clean["series_id"].unique())[:8]:
        own = clean[clean["series_id"] == series].sort_values("ds")
        if len(own) < 2:
            continue
        keys = own.merge(hol, "left", ["series_id", "ds"])["hol"]
        keys = [list(k) if isinstance(k, (list, np.ndarray)) else [] for k in keys]
        names = sorted(set(itertools.chain(*keys)))
        y = own["y"].to_numpy()
        scale = np.abs(y).max() or 1.0
        days = own["ds"].to_numpy(dtype="datetime64[s]").astype(float) / 86400
        t = (days - days[0]) / (days[-1] - days[0])
        n, size = len(y), math.floor(0.8 * len(y))
        changes = min(25, size - 1)
        hinges = [np.maximum(t - t[round(j * (size - 1) / changes)], 0) for j in range(1, changes + 1)]
        x = np.column_stack([t, np.ones(n), *hinges, plain_columns(days, names, keys)])
        yhat = own.merge(found, "left", ["series_id", "ds"])["yhat"].to_numpy() / scale
        pull = 400 * x.T @ (y / scale - yhat)  # must balance the penalties' slopes
        smooth = [0, 1, *range(2 + changes, x.shape[1])]
        ridge = np.array([0.04, 0.04, *[0.01] * (len(smooth) - 2)])
        assert (np.abs(pull[2 : 2 + changes]) <= 20 + 1e-3).all()
        z = np.zeros(x.shape[1])
        z[smooth] = pull[smooth] / ridge
        active = 2 + np.flatnonzero(np.abs(np.abs(pull[2 : 2 + changes]) - 20) < 1e-3)
        rest = yhat - x @ z
        z[active] = np.linalg.lstsq(x[:, active], rest, rcond=None)[0] if len(active) else []
        assert np.abs(x @ z - yhat).max() < 1e-4
        assert (z[active] * pull[active] >= -1e-4).all()


def test_verdicts_rest_on_their_forecast_and_repeat_from_stored_models(spark, sf001, work_dir):
    first = {r["series_id"]: r for r in FP.metric_monitor_verdicts(spark, sf001, work_dir + "/m", tune=False).collect()}
    again = {r["series_id"]: r for r in FP.metric_monitor_verdicts(spark, sf001, work_dir + "/m", tune=False).collect()}
    assert set(first) == {r["series_id"] for r in M.cycle_check_configured(spark, sf001).collect()} == set(again)
    marked = {(r["series_id"], r["ds"]) for r in M.mask_known_anomalies(spark, sf001).where("masked").collect()}
    actual = {}
    for r in M.clean(spark, sf001).collect():
        actual.setdefault(r["series_id"], {})[r["ds"]] = r["y"]
    for series, row in first.items():
        if row["route"] != "forecast":
            assert row["model_status"] is row["forecast"] is row["eps"] is None
            continue
        assert (row["model_status"], again[series]["model_status"]) == ("started", "load")
        assert row.asDict() | {"model_status": "load"} == again[series].asDict()
        forecast = {f["ds"]: f["yhat"] for f in row["forecast"]}
        assert list(forecast) == sorted(actual[series]) and forecast[row["ds"]] == row["yhat"]
        kept = [(actual[series][ds], yhat) for ds, yhat in forecast.items() if (series, ds) not in marked]
        y, yhat = np.array(kept).T
        assert np.sqrt(np.mean((y - yhat) ** 2)) <= 1.05 * y.std() + 0.001 * np.abs(y).max()


def test_series_are_fitted_in_many_tasks(spark):
    ids = spark.range(200).select(F.col("id").cast("string").alias("series_id"))
    joined = ids.join(ids.withColumn("y", F.lit(1.0)).hint("merge"), "series_id")
    where = FC.by_series(joined).groupBy("series_id").applyInPandas(
        lambda pdf: pd.DataFrame({"task": [TaskContext.get().partitionId()]}), "task int")
    assert where.distinct().count() > 4
