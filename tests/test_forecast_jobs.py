"""Forecast and monitor jobs on small made-up series."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from vigil.operators import config as C
from vigil.operators import forecast as FC
from vigil.operators import series as S
from vigil.plans import forecasting as FP
from vigil.plans import monitor as M
from vigil.plans import ranking as R

START = dt.datetime(2026, 1, 1)


def rows_of(df):
    return normalize([tuple(r) for r in df.collect()])


def wave(days, bump=0.0):
    """A weekly wave on a slow trend, made up for the test."""
    y = [50 + 0.05 * i + 8 * math.sin(2 * math.pi * i / 7) + 0.3 * ((i * 7919) % 11) for i in range(days)]
    y[-1] += bump
    return [("s1", START + dt.timedelta(days=i), v) for i, v in enumerate(y)]


def points(spark, rows):
    return spark.createDataFrame(rows, "series_id string, ds timestamp_ntz, y double")


@pytest.mark.parametrize("periods", [1, 3])
def test_stored_models_reach_the_newest_point(spark, periods):
    frame = lambda rows: points(spark, rows)
    settings = spark.createDataFrame([("s1", "D", periods)], "series_id string, freq string, predict_periods int")
    history = frame(wave(120))
    none = spark.createDataFrame([], "series_id string, ds timestamp_ntz, hol array<string>")
    windows = FC.backtest_windows(S.series_profile(history))
    models = FC.fit_models(FC.training_frame(history, none, windows), FP.default_params(history)).cache()
    for later in (0, 1, 2, 5):
        now = frame(wave(120 + later))
        newest = START + dt.timedelta(days=119 + later)
        found = FC.forecast_to_latest(models, now, settings).where(f"ds = timestamp_ntz'{newest}'").collect()
        assert len(found) == 1 and math.isfinite(found[0]["yhat"])
        assert later or abs(found[0]["yhat"] - wave(120)[-1][2]) < 3


def test_monitor_rerun_uses_the_stored_model(spark, sf001, work_dir):
    first = {r["series_id"]: r for r in FP.metric_monitor(spark, sf001, table=work_dir + "/m", tune=False).collect()}
    again = {r["series_id"]: r for r in FP.metric_monitor(spark, sf001, table=work_dir + "/m", tune=False).collect()}
    judged = [s for s, r in first.items() if r["outlier_pred"] is not None]
    assert judged
    for s in judged:
        assert (first[s]["model_status"], again[s]["model_status"]) == ("started", "load")
        assert again[s]["outlier_pred"] == first[s]["outlier_pred"]
        assert again[s]["yhat"] == pytest.approx(first[s]["yhat"], rel=1e-6)


def test_any_settings_can_be_fitted_and_scored(spark, sf001):
    wanted = [FC.GRID[3], {**FC.GRID[5], "cps": 0.5}]
    fitted = FP.fit_forecast_model(spark, sf001, wanted).groupBy("series_id").count().collect()
    assert fitted and all(r["count"] == 2 for r in fitted)
    scored = FP.backtest_score(spark, sf001, wanted).select("cand", "cps").distinct().orderBy("cand").collect()
    assert [tuple(r) for r in scored] == [(0, 0.05), (1, 0.5)]


def test_grid_search_takes_the_earliest_of_equal_scores(spark):
    scores = spark.createDataFrame([("a", 1, 0.5), ("a", 0, 0.5), ("a", 2, None), ("b", 1, None), ("b", 3, 0.9)],
                                   "series_id string, cand int, score double")
    assert {r["series_id"]: r["cand"] for r in FC.best_candidate(scores).collect()} == {"a": 0, "b": 3}


def test_a_restarted_backfill_leaves_no_day_stale(spark, sf001, work_dir, monkeypatch):
    days, small = R.log_days(spark, sf001)[:4], {"min_query": 3, "k": 5}
    run = lambda **more: R.ranking_backfill(spark, sf001, work_dir + "/t", days[0], days[-1], **small, **more)
    run()
    seen, real = [], R.run_ranking_day

    def stops(*args):
        seen.append(args[3])
        if len(seen) == 2:
            raise RuntimeError("stopped for the test")
        return real(*args)

    monkeypatch.setattr(R, "run_ranking_day", stops)
    with pytest.raises(RuntimeError):
        run(restart_from=days[1])
    seen.clear()
    monkeypatch.setattr(R, "run_ranking_day", lambda *args: seen.append(args[3]) or real(*args))
    run()
    assert len(seen) == 2  # the day that stopped and the one after it


def test_invalid_holidays_are_set_aside(spark, odd, work_dir):
    kept = M.valid_holiday_calendar(spark, odd, out_dir=work_dir)
    aside = spark.read.parquet(f"{work_dir}/quarantine")
    assert aside.count() > 0 and kept.where("lower_window > 0 or upper_window < 0 or ds is null").count() == 0


@pytest.mark.parametrize("level", [50, 90])
def test_approximate_threshold_lies_between_neighbouring_percentiles(spark, level):
    rng = np.random.default_rng(3)
    series = {f"s{n}": rng.normal(0, 5, n).cumsum() for n in (12, 60, 900)}
    rows = [(s, START + dt.timedelta(days=i), float(v)) for s, y in series.items() for i, v in enumerate(y)]
    found = {r["series_id"]: r["sen_threshold"] for r in S.sensitivity_approx(points(spark, rows), 7, level).collect()}
    for s, y in series.items():
        low, high = np.percentile(np.abs(np.diff(y)), [level - 1, level + 1])
        assert low - 1e-9 <= found[s] <= high + 1e-9


@pytest.fixture(scope="module")
def replayed(spark, sf001):
    return FP.monitor_verdict_backfill(spark, sf001, tune=False).toPandas()


def test_backfill_covers_every_day_since_the_first_row(spark, sf001, replayed):
    rows = S.parse_points(spark.read.parquet(f"{sf001}/metric_points.parquet")).where("ds is not null")
    since = {r[0]: r[1] for r in rows.where("y is not null").groupBy("series_id").agg(F.to_date(F.min("loaded_at"))).collect()}
    newest = rows.agg(F.to_date(F.max("ds"))).first()[0]
    got = replayed.groupby("series_id")["as_of"].agg(["min", "max", "size", "nunique"])
    assert {tuple(r) for r in got.itertuples()} == {
        (s, day, newest, n, n) for s, day in since.items() if (n := (newest - day).days + 1) > 0}
    assert (replayed["ds"].dt.date <= replayed["as_of"]).all()


def test_a_replayed_day_equals_a_monitor_run_on_that_day(spark, sf001, replayed):
    """The day on which most models were trained, and one much later that uses them."""
    started = replayed[replayed["model_status"] == "started"]
    first = started["as_of"].mode()[0]
    ids = sorted(started[started["as_of"] == first]["series_id"])
    later = first + (replayed["as_of"].max() - first) / 2
    cfg, holidays, models = M.config(spark, sf001), FP.holidays(spark, sf001), None
    parsed = S.parse_points(spark.read.parquet(f"{sf001}/metric_points.parquet")).where(F.col("series_id").isin(ids))
    marks = spark.read.parquet(f"{sf001}/anomaly_times.parquet")
    for day in (first, later):
        known = S.resolve_points(parsed.where(F.to_date("loaded_at") <= F.lit(day)))
        points = C.mask_known_anomalies(known, marks.where(F.to_date("marked_at") <= F.lit(day))).select("series_id", "ds", "y")
        verdicts, new = FP.monitor(points, cfg, holidays, models, tune=False)
        models = models or new.withColumn("status", F.lit("load"))
        alone = {r["series_id"]: r for r in verdicts.where(F.col("series_id").isin(ids)).collect()}
        found = {r["series_id"]: r for r in replayed[replayed["as_of"] == day].to_dict("records") if r["series_id"] in ids}
        assert set(found) == set(alone) != set()
        for series, row in found.items():
            for name in FP.VERDICT_COLUMNS:
                expected, value = alone[series][name], row[name]
                if expected is None:
                    assert pd.isna(value), (day, series, name)
                elif isinstance(expected, float):
                    assert value == pytest.approx(expected, rel=1e-6, abs=1e-9), (day, series, name)
                else:
                    assert value == expected, (day, series, name)


def test_outlier_flags_are_compared_with_marked_times(spark, sf001):
    flags = {(r["series_id"], r["ds"]) for r in M.residual_outlier_flags(spark, sf001).where("outlier_pred = 1").collect()}
    marked = {(r["series_id"], r["ds"]) for r in M.mask_known_anomalies(spark, sf001).where("masked").collect()}
    found = M.outlier_flag_review(spark, sf001).collect()
    assert sum(r["flagged_cnt"] for r in found) == len(flags) and sum(r["caught_cnt"] for r in found) == len(flags & marked)
    assert sum(r["points"] for r in found) == M.residual_outlier_flags(spark, sf001).count()


def test_components_add_up_to_the_forecast(spark, sf001):
    rows = FP.forecast_components(spark, sf001).where("yhat is not null").collect()
    assert rows and all(math.isclose(r["trend"] + r["seasonal"] + r["holidays"], r["yhat"], abs_tol=1e-6 * (1 + abs(r["yhat"]))) for r in rows)


def test_triage_is_summed_up_and_routed_by_status(spark, sf001):
    triage = {r["series_id"]: r["route"] for r in M.monitor_triage(spark, sf001).collect()}
    assert sum(r["series_cnt"] for r in M.triage_summary(spark, sf001).collect()) == len(triage)
    due = sorted(s for s, route in triage.items() if route == "forecast")
    models = spark.createDataFrame(list(zip(due, ["offline", "started", "load", "online"])), "series_id string, status string")
    known = {r["series_id"]: r["status"] for r in models.collect()}
    found = {r["series_id"]: r["action"] for r in M.route_series_by_model_status(spark, sf001, models).collect()}
    assert found == {s: "train" if known.get(s, "offline") == "offline" else "score" for s in due}
