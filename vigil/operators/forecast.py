"""Forecast operators in Spark: training frames, parameter search, the
model table and prediction.

Fitting runs in grouped pandas functions (one series and setting per group,
all groups in parallel). Prediction does not leave the JVM: a model row
stores its scales, changepoints and coefficients, and ``predict`` evaluates
the trend, Fourier and holiday terms as column expressions.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators import forecast_model as fm
from vigil.operators.series import by_series

# The 16 seasonality settings, searched in this order (earliest wins ties):
# yearly, weekly and daily switches, True first, and the mode varying fastest.
GRID = [
    {"yearly": y, "weekly": w, "daily": d, "mode": m}
    for y, w, d, m in itertools.product([True, False], [True, False], [True, False], ["additive", "multiplicative"])
]
DEFAULT_SCALES = {"cps": 0.05, "hps": 10.0, "sps": 10.0}
# Prior-scale ranges of the coordinate search, each swept in this order.
SEASONALITY_PRIOR_RANGE = [float(v) for v in range(10, 0, -1)]
HOLIDAYS_PRIOR_RANGE = [float(v) for v in range(10, 0, -1)]
CHANGEPOINT_PRIOR_RANGE = [round(0.05 + 0.5 * i, 2) for i in range(20)]
EARLY_STOP_SCORE = 0.001
PRUNE_FACTOR = 1.2
PRUNE_START = 1e10


# -- backtest windows -------------------------------------------------------

# Spans in whole days whose initial window, in seconds, is fixed; all others take a share.
FIXED_WINDOWS = [(0, 2, 25 * 3600.0), (10, 13, 8 * 86400.0), (369, 699, 367 * 86400.0)]
INITIAL_SHARE, PERIOD_SHARE, HORIZON_SHARE = 1.9, 4.2, 2.2


def backtest_windows(profile: DataFrame) -> DataFrame:
    """Initial window, step, horizon, cutoff and weight from the span."""
    span = (
        F.unix_micros(F.col("last_ds").cast("timestamp")) - F.unix_micros(F.col("first_ds").cast("timestamp"))
    ) / 1e6
    d = F.floor(span / 86400)
    fixed = F.coalesce(*[F.when(d.between(low, high), F.lit(seconds)) for low, high, seconds in FIXED_WINDOWS])
    initial = F.coalesce(fixed, span / INITIAL_SHARE)
    period = F.coalesce(fixed, span / PERIOD_SHARE)
    horizon = F.when(fixed.isNotNull(), span - fixed).otherwise(span / HORIZON_SHARE)
    weight = F.when(fixed.isNotNull(), horizon / span).otherwise(1 - 1 / INITIAL_SHARE)
    valid = horizon > 0
    horizon_us = (horizon * 1e6).cast("long")
    cutoff = F.timestamp_micros(F.unix_micros(F.col("last_ds").cast("timestamp")) - horizon_us).cast("timestamp_ntz")
    return profile.select(
        "series_id",
        d.cast("long").alias("span_days"),
        initial.alias("initial_seconds"),
        period.alias("period_seconds"),
        F.when(valid, horizon).alias("horizon_seconds"),
        F.when(valid, cutoff).alias("cutoff"),
        F.when(valid, weight).alias("weight"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def fold_of(first_ns: float, last_ns: float) -> tuple[float | None, float | None, float | None]:
    """Cutoff, horizon and weight of one series, as ``backtest_windows`` gives them; times in nanoseconds."""
    span = (last_ns - first_ns) / 1e9
    fixed = next((seconds for low, high, seconds in FIXED_WINDOWS if low <= span // 86400 <= high), None)
    horizon = span / HORIZON_SHARE if fixed is None else span - fixed
    if horizon <= 0:
        return None, None, None
    weight = 1 - 1 / INITIAL_SHARE if fixed is None else horizon / span
    return last_ns - math.floor(horizon * 1e6) * 1e3, horizon * 1e9, weight


# -- holidays and spines ----------------------------------------------------

def holiday_features(points: DataFrame, settings: DataFrame, holidays: DataFrame) -> DataFrame:
    """(series_id, ds, holiday, offset) for each observation day covered by
    a holiday window of the series' calendar. The calendar is small and
    fixed-size, so its expansion over offsets is broadcast."""
    expanded = holidays.select(
        "calendar", "holiday", "ds",
        F.explode(F.sequence("lower_window", "upper_window")).alias("offset"),
    ).select(
        "calendar", "holiday", F.col("offset").cast("int"), F.date_add("ds", F.col("offset")).alias("day")
    )
    pts = points.join(settings.select("series_id", "calendar"), "series_id").where(F.col("calendar").isNotNull())
    return pts.join(
        F.broadcast(expanded), (pts["calendar"] == expanded["calendar"]) & (F.to_date(pts["ds"]) == expanded["day"])
    ).select("series_id", "ds", "holiday", "offset")


def holiday_keys(features: DataFrame) -> DataFrame:
    """Active holiday keys ``holiday|offset`` per (series_id, ds)."""
    return features.groupBy("series_id", "ds").agg(
        F.array_sort(F.collect_set(F.concat_ws("|", "holiday", F.col("offset").cast("string")))).alias("hol")
    )


def month_end(ts: Column) -> Column:
    return F.to_timestamp_ntz(F.date_format(F.last_day(ts), "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))


def future_steps(last_ds: Column, freq: Column, steps: Column) -> Column:
    """Array of the ``steps`` times after ``last_ds``: days for 'D', month
    ends (00:00) of the following months for 'M'."""
    idx = F.sequence(F.lit(1), F.greatest(steps, F.lit(1)))
    daily = F.transform(idx, lambda i: last_ds + F.make_dt_interval(i))
    monthly = F.transform(idx, lambda i: month_end(F.add_months(F.last_day(last_ds), i)))
    return F.when(steps < 1, F.array().cast("array<timestamp_ntz>")).when(freq == "M", monthly).otherwise(daily)


def future_spine(points: DataFrame, settings: DataFrame) -> DataFrame:
    """History times plus ``predict_periods`` future steps per series."""
    last = points.groupBy("series_id").agg(F.max("ds").alias("last_ds")).join(settings, "series_id", "left")
    future = last.select(
        "series_id",
        F.explode(future_steps(F.col("last_ds"), F.coalesce("freq", F.lit("D")), F.coalesce("predict_periods", F.lit(1))))
        .alias("ds"),
    ).withColumn("is_future", F.lit(True))
    history = points.select("series_id", "ds", F.lit(False).alias("is_future"))
    return history.unionByName(future)


# -- training frames --------------------------------------------------------

def training_frame(points: DataFrame, hol: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows a fit needs: time, value (NULL when masked), holiday keys and the
    series' backtest fold."""
    w = windows.select(
        "series_id", "cutoff", F.col("horizon_seconds"), F.col("weight"),
    )
    return (
        points.join(hol, ["series_id", "ds"], "left")
        .join(w, "series_id", "left")
        .select("series_id", "ds", "y", "hol", "cutoff", "horizon_seconds", "weight")
    )


PARAM_FIELDS = ["yearly", "weekly", "daily", "mode", "cps", "hps", "sps"]

SCORE_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("cand", T.IntegerType()),
    *[T.StructField(f, T.BooleanType()) for f in ("yearly", "weekly", "daily")],
    T.StructField("mode", T.StringType()),
    *[T.StructField(f, T.DoubleType()) for f in ("cps", "hps", "sps")],
    T.StructField("score", T.DoubleType()),
    T.StructField("train_mape", T.DoubleType()),
    T.StructField("cv_mape", T.DoubleType()),
])


def _arrays(pdf: pd.DataFrame):
    pdf = pdf.sort_values("ds")
    ds_ns = pdf["ds"].to_numpy(dtype="datetime64[ns]").astype("int64").astype(float)
    y = pdf["y"].to_numpy(dtype=float)
    hol = [None if h is None or (isinstance(h, float) and math.isnan(h)) else list(h) for h in pdf["hol"]]
    first = pdf.iloc[0]
    cutoff = first["cutoff"]
    cutoff_ns = None if pd.isna(cutoff) else float(pd.Timestamp(cutoff).value)
    horizon = first["horizon_seconds"]
    horizon_ns = None if pd.isna(horizon) else float(horizon) * 1e9
    weight = None if pd.isna(first["weight"]) else float(first["weight"])
    return ds_ns, y, hol, cutoff_ns, horizon_ns, weight


def _params(row) -> dict:
    return {f: (row[f].item() if hasattr(row[f], "item") else row[f]) for f in PARAM_FIELDS}


def score_candidates(train: DataFrame, cands: list[dict]) -> DataFrame:
    """Blended backtest score of every candidate setting for every series.

    Settings may leave out prior scales. Each series is sent once and all its
    settings are scored there; series run in parallel.
    """
    cands = [{**DEFAULT_SCALES, **c} for c in cands]

    def score_series(pdf: pd.DataFrame) -> pd.DataFrame:
        test = fm.Backtest(*_arrays(pdf))
        return pd.DataFrame([
            {"series_id": pdf["series_id"].iloc[0], "cand": i, **{f: c[f] for f in PARAM_FIELDS}, **test.score(c)}
            for i, c in enumerate(cands)
        ])

    return by_series(train).groupBy("series_id").applyInPandas(score_series, SCORE_SCHEMA)


def best_candidate(scores: DataFrame) -> DataFrame:
    """Lowest score per series; the earliest candidate wins ties and a
    missing score never wins."""
    order = F.struct(F.col("score").isNull(), F.col("score"), F.col("cand"))
    return scores.groupBy("series_id").agg(F.min_by(F.struct(*[c for c in scores.columns if c != "series_id"]), order)
                                           .alias("b")).select("series_id", "b.*")


def grid_search(train: DataFrame) -> DataFrame:
    return best_candidate(score_candidates(train, GRID))


# -- coordinate search and the model table ----------------------------------

MODEL_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("status", T.StringType()),
    *[T.StructField(f, T.BooleanType()) for f in ("yearly", "weekly", "daily")],
    T.StructField("mode", T.StringType()),
    *[T.StructField(f, T.DoubleType()) for f in ("cps", "hps", "sps")],
    T.StructField("score", T.DoubleType()),
    T.StructField("searched", T.IntegerType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("sigma_obs", T.DoubleType()),
    T.StructField("delta", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("hol_names", T.ArrayType(T.StringType())),
    T.StructField("hol_beta", T.ArrayType(T.DoubleType())),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("t0", T.TimestampNTZType()),
    T.StructField("span_seconds", T.DoubleType()),
    T.StructField("trained_until", T.TimestampNTZType()),
    T.StructField("converged", T.BooleanType()),
])


def _model_row(series_id: str, status: str, params: dict, score, searched: int, model: dict, last_ns: float) -> dict:
    n_s = int(model["mask"].sum())
    return {
        "series_id": series_id, "status": status, **params, "score": score, "searched": searched,
        "k": float(model["theta"][0]), "m": float(model["theta"][1]), "sigma_obs": float(model["sigma"]),
        "delta": [float(v) for v in model["theta"][2:]],
        "beta": [float(v) for v in fm.full_seasonal_beta(model)],
        "changepoints": [float(v) for v in model["cps"]],
        "hol_names": list(model["hol_names"]),
        "hol_beta": [float(v) for v in model["beta"][n_s:]],
        "y_scale": model["y_scale"],
        "t0": pd.Timestamp(int(model["t0"])).to_pydatetime(),
        "span_seconds": model["span"] / 1e9,
        "trained_until": pd.Timestamp(int(last_ns)).to_pydatetime(), "converged": model["converged"],
    }


def _sweep(score_of, setting: dict, scale: str, values: list[float], limit: float) -> tuple[list[tuple], float]:
    """Score a scale's values in turn, until one is good enough or above ``limit``.

    Returns the settings tried with their scores, and the limit for the next
    sweep: ``PRUNE_FACTOR`` times the last score that was not above its own.
    """
    trials = []
    for value in values:
        setting = {**setting, scale: value}
        trials.append((setting, score_of(setting)))
        score = trials[-1][1]
        if score is None:
            continue
        if score > limit:
            break
        limit = PRUNE_FACTOR * score
        if score <= EARLY_STOP_SCORE:
            break
    return trials, limit


def coordinate_path(score_of, start: dict, start_score: float | None):
    """Tune the three prior scales one after the other from ``start``.

    All scales begin at their first value. A sweep goes on from the last
    setting that the one before it tried, not from the best. No sweep begins
    once a score of at most ``EARLY_STOP_SCORE`` is known. Returns the best
    setting, the earliest of equals, its score and how many were tried.
    """
    ranges = {"sps": SEASONALITY_PRIOR_RANGE, "hps": HOLIDAYS_PRIOR_RANGE, "cps": CHANGEPOINT_PRIOR_RANGE}
    known = [({**start, **{scale: values[0] for scale, values in ranges.items()}}, start_score)]
    limit = PRUNE_FACTOR * PRUNE_START
    for scale, values in ranges.items():
        if any(score is not None and score <= EARLY_STOP_SCORE for _, score in known):
            break
        # the first values of the later scales are part of the first sweep
        trials, limit = _sweep(score_of, known[-1][0], scale, values if scale == "sps" else values[1:], limit)
        known += trials
    best, score = min(known, key=lambda trial: math.inf if trial[1] is None else trial[1])
    return best, score, len(known) - 1


def search(test: fm.Backtest, start: dict | None = None, start_score: float | None = None) -> tuple[dict, float | None, int, dict]:
    """The best setting of a series, its score, how many were tried, and its model.

    ``start`` is the setting that the tuning of prior scales begins with; the
    best of the grid unless given.
    """
    if start is None:
        scores = [test.score({**DEFAULT_SCALES, **s})["score"] for s in GRID]
        start_score, best = min((math.inf if score is None else score, i) for i, score in enumerate(scores))
        start, start_score = GRID[best], None if start_score == math.inf else start_score
    best, score, tried = coordinate_path(lambda p: test.score(p)["score"], {**start, **DEFAULT_SCALES}, start_score)
    return best, score, tried, fm.at_least_level(test.design, test.fit(test.design, best))


def _tune_group(pdf: pd.DataFrame) -> pd.DataFrame:
    ds_ns, y, hol, *fold = _arrays(pdf)
    first = pdf.iloc[0]
    start = {f: (first[f].item() if hasattr(first[f], "item") else first[f]) for f in ("yearly", "weekly", "daily", "mode")}
    start_score = None if pd.isna(first["score"]) else float(first["score"])
    best, score, tried, model = search(fm.Backtest(ds_ns, y, hol, *fold), start, start_score)
    row = _model_row(str(first["series_id"]), "started", {f: best[f] for f in PARAM_FIELDS}, score, tried,
                     model, float(ds_ns.max()))
    return pd.DataFrame([row])


def coordinate_search(train: DataFrame, grid_best: DataFrame) -> DataFrame:
    """Model rows (status ``started``) after the prior-scale search, one
    grouped call per series; series run in parallel."""
    start = grid_best.select("series_id", "yearly", "weekly", "daily", "mode", "score")
    return by_series(train.join(start, "series_id")).groupBy("series_id").applyInPandas(_tune_group, MODEL_SCHEMA)


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    ds_ns, y, hol, _, _, _ = _arrays(pdf)
    first = pdf.iloc[0]
    params = _params(first)
    old = _stored(first) if "k" in pdf.columns and not pd.isna(first["k"]) else None
    model = fm.fit_series(ds_ns, y, hol, params, old)
    status = str(first["status"]) if "status" in pdf.columns and not pd.isna(first["status"]) else "started"
    score = float(first["score"]) if "score" in pdf.columns and not pd.isna(first["score"]) else None
    row = _model_row(str(first["series_id"]), status, params, score, 1, model, float(ds_ns.max()))
    return pd.DataFrame([row])


def _stored(row) -> dict:
    """A row of the model table as the model it was written from."""
    return {
        "theta": np.concatenate([[row["k"], row["m"]], np.asarray(row["delta"], dtype=float)]),
        "seasonal": np.asarray(row["beta"], dtype=float), "sigma": float(row["sigma_obs"]),
        "hol_names": list(row["hol_names"]), "hol_beta": np.asarray(row["hol_beta"], dtype=float),
        "cps": np.asarray(row["changepoints"], dtype=float), "y_scale": float(row["y_scale"]),
        "t0": float(pd.Timestamp(row["t0"]).value), "span": float(row["span_seconds"]) * 1e9,
        "mult": row["mode"] == "multiplicative",
    }


def fit_models(train: DataFrame, params: DataFrame) -> DataFrame:
    """One model row per row of ``params`` (``series_id`` and a setting's
    columns); a series may have any number of distinct settings."""
    return by_series(train.join(params, "series_id")).groupBy("series_id", *PARAM_FIELDS).applyInPandas(_fit_group, MODEL_SCHEMA)


def refit_models(train: DataFrame, models: DataFrame) -> DataFrame:
    """Refit stored models on current data with their saved settings,
    starting from their coefficients; ``load`` becomes ``online``."""
    warm = models.select(
        "series_id", *PARAM_FIELDS, "score", "k", "m", "sigma_obs", "delta", "beta", "hol_names", "hol_beta", "changepoints",
        "y_scale", "t0", "span_seconds",
        F.when(F.col("status") == "load", "online").otherwise(F.col("status")).alias("status"),
    )
    return by_series(train.join(warm, "series_id")).groupBy("series_id").applyInPandas(_fit_group, MODEL_SCHEMA)


# -- prediction in column expressions ---------------------------------------

def _seasonal_terms(days: Column) -> Column:
    terms = []
    for _, period, order in fm.SEASONALITIES:
        for i in range(1, order + 1):
            arg = F.lit(2.0 * math.pi * i / period) * days
            terms += [F.sin(arg), F.cos(arg)]
    return F.array(*terms)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def predict(models: DataFrame, spine: DataFrame, hol: DataFrame | None = None) -> DataFrame:
    """``yhat`` and its parts for every (series_id, ds) of ``spine``.

    ``hol`` holds active holiday keys per (series_id, ds); without it no
    holiday effect is applied. Adds ``trend``, ``seasonal``, ``holidays`` and
    ``yhat`` in the original units.
    """
    df = spine.join(models, "series_id")
    if hol is not None:
        df = df.join(hol, ["series_id", "ds"], "left")
    else:
        df = df.withColumn("hol", F.lit(None).cast("array<string>"))
    micros = F.unix_micros(F.col("ds").cast("timestamp"))
    days = micros / F.lit(86_400e6)
    t = (micros - F.unix_micros(F.col("t0").cast("timestamp"))) / (F.col("span_seconds") * F.lit(1e6))
    hinge = F.aggregate(
        F.zip_with("changepoints", "delta", lambda s, d: d * F.greatest(t - s, F.lit(0.0))),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    trend = F.col("k") * t + F.col("m") + hinge
    seasonal = _dot(_seasonal_terms(days), F.col("beta"))
    hol_map = F.map_from_arrays("hol_names", "hol_beta")
    holidays = F.aggregate(
        F.transform(F.coalesce("hol", F.array().cast("array<string>")),
                    lambda k: F.coalesce(F.element_at(hol_map, k), F.lit(0.0))),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    mult = F.col("mode") == "multiplicative"
    scale = F.col("y_scale")
    out = df.withColumn("_trend", trend).withColumn("_seas", seasonal).withColumn("_hol", holidays)
    return out.select(
        *[c for c in spine.columns],
        (scale * F.col("_trend")).alias("trend"),
        F.when(mult, scale * F.col("_trend") * F.col("_seas")).otherwise(scale * F.col("_seas")).alias("seasonal"),
        F.when(mult, scale * F.col("_trend") * F.col("_hol")).otherwise(scale * F.col("_hol")).alias("holidays"),
        F.when(mult, scale * F.col("_trend") * (1 + F.col("_seas") + F.col("_hol")))
        .otherwise(scale * (F.col("_trend") + F.col("_seas") + F.col("_hol")))
        .alias("yhat"),
    )


# -- catching up to the newest observation ---------------------------------

def _sec(c: Column) -> Column:
    return F.unix_seconds(c.cast("timestamp"))


def forecast_to_latest(models: DataFrame, points: DataFrame, settings: DataFrame, hol: DataFrame | None = None) -> DataFrame:
    """Forecast each model from its training history up to the newest
    observation.

    The model's own forecast covers its training history plus
    ``predict_periods`` steps. The gap is the distance from that forecast's
    end to the newest observation, in units of the series' last step: a
    positive gap extends it to ``int(periods * (gap + 1))`` steps; otherwise it
    already covers the newest observation and stays as it is. Monthly series
    count calendar months. Observed times after training are forecast even if
    they lie off the regular steps.
    """
    w = Window.partitionBy("series_id").orderBy(F.col("ds").desc())
    last_two = (
        points.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
        .groupBy("series_id").agg(F.max("ds").alias("data_end"), F.min_by("ds", F.col("_r") == 1).alias("prev_ds"))
    )
    info = (
        models.select("series_id", "trained_until")
        .join(last_two, "series_id")
        .join(settings.select("series_id", "freq", "predict_periods"), "series_id", "left")
        .withColumn("freq", F.coalesce("freq", F.lit("D")))
        .withColumn("periods", F.coalesce("predict_periods", F.lit(1)))
    )
    steps = future_steps(F.col("trained_until"), F.col("freq"), F.col("periods"))
    fc_end = F.element_at(steps, -1)
    gap_d = F.coalesce(
        F.try_divide(_sec(F.col("data_end")) - _sec(fc_end), _sec(F.col("data_end")) - _sec(F.col("prev_ds"))), F.lit(0.0))
    gap_m = F.months_between(F.last_day("data_end"), F.last_day(fc_end)) / F.greatest(
        F.months_between(F.last_day("data_end"), F.last_day("prev_ds")), F.lit(1.0)
    )
    info = info.withColumn("gap", F.when(F.col("freq") == "M", gap_m).otherwise(gap_d))
    info = info.withColumn(
        "horizon",
        F.when(F.col("gap") > 0, F.floor(F.col("periods") * (F.col("gap") + 1)).cast("int")).otherwise(F.col("periods")),
    )
    history = points.join(info, "series_id", "left_semi").select("series_id", "ds")
    future = info.select(
        "series_id", F.explode(future_steps(F.col("trained_until"), F.col("freq"), F.col("horizon"))).alias("ds")
    )
    spine = history.unionByName(future).distinct()
    return predict(models, spine, hol).select("series_id", "ds", "yhat")
