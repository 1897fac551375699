"""Reference SQL for the metric-monitor jobs, written for DuckDB over the raw
tables registered as views under their own names. The tests run each
statement and compare it with the Spark job."""

# Resolved points: strict time parsing, NaN as NULL, latest arrival wins,
# then the greater value with NULL last.
RESOLVED_POINTS_BODY = """
    SELECT series_id, ds, y, loaded_at FROM (
        SELECT series_id, ds, y, loaded_at,
               ROW_NUMBER() OVER (PARTITION BY series_id, ds
                                  ORDER BY loaded_at DESC, y DESC NULLS LAST) AS rn
        FROM (
            SELECT series_id,
                   CASE WHEN regexp_full_match(ds, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                        THEN try_strptime(ds, '%Y-%m-%d %H:%M:%S') END AS ds,
                   CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
                   loaded_at
            FROM metric_points
        ) p WHERE ds IS NOT NULL
    ) r WHERE rn = 1
"""

CLEAN_POINTS_BODY = f"SELECT series_id, ds, y FROM ({RESOLVED_POINTS_BODY}) c WHERE y IS NOT NULL"

INGEST_METRIC_POINTS_SQL = f"SELECT * FROM ({RESOLVED_POINTS_BODY}) r"

CONFLICTING_POINTS_SQL = f"""
WITH p AS (
    SELECT series_id,
           CASE WHEN regexp_full_match(ds, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN try_strptime(ds, '%Y-%m-%d %H:%M:%S') END AS ds,
           CASE WHEN isnan(y) THEN NULL ELSE y END AS y, loaded_at
    FROM metric_points
)
SELECT g.series_id, g.ds, g."values", g."rows", g.first_loaded_at, g.last_loaded_at, r.y AS kept_y
FROM (
    SELECT series_id, ds, COUNT(DISTINCT y) + MAX(CASE WHEN y IS NULL THEN 1 ELSE 0 END) AS "values",
           COUNT(*) AS "rows", MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
    FROM p WHERE ds IS NOT NULL GROUP BY series_id, ds
) g
LEFT JOIN ({RESOLVED_POINTS_BODY}) r ON g.series_id = r.series_id AND g.ds = r.ds
WHERE g."values" >= 2
"""

EFFECTIVE_MONITOR_CONFIG_BODY = """
    SELECT series_id, metric_name, freq, cycle_day, sen_level, smooth_n, predict_periods, calendar, updated_at,
           problem IS NULL AS valid, problem
    FROM (
        SELECT c.*,
               CASE WHEN freq IS NULL OR freq NOT IN ('D', 'M') THEN 'freq'
                    WHEN cycle_day IS NULL OR cycle_day < 1 THEN 'cycle_day'
                    WHEN sen_level IS NULL OR sen_level NOT BETWEEN 1 AND 99 THEN 'sen_level'
                    WHEN smooth_n IS NULL OR smooth_n < 1 THEN 'smooth_n'
                    WHEN predict_periods IS NULL OR predict_periods < 1 THEN 'predict_periods'
                    WHEN calendar IS NOT NULL
                         AND calendar NOT IN (SELECT calendar FROM holiday_calendar WHERE calendar IS NOT NULL)
                         THEN 'calendar'
               END AS problem
        FROM (SELECT * FROM monitor_config
              QUALIFY ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY updated_at DESC) = 1) c
    ) x
"""

EFFECTIVE_MONITOR_CONFIG_SQL = f"SELECT * FROM ({EFFECTIVE_MONITOR_CONFIG_BODY}) e"

VALID_HOLIDAY_CALENDAR_BODY = """
    SELECT calendar, holiday, ds, MIN(lower_window) AS lower_window, MAX(upper_window) AS upper_window
    FROM (
        SELECT calendar, regexp_replace(holiday, '^\\s+|\\s+$', '', 'g') AS holiday,
               CASE WHEN regexp_full_match(ds, '\\d{4}-\\d{2}-\\d{2}')
                    THEN CAST(try_strptime(ds, '%Y-%m-%d') AS DATE) END AS ds,
               lower_window, upper_window
        FROM holiday_calendar
    ) h
    WHERE ds IS NOT NULL AND lower_window <= 0 AND upper_window >= 0
    GROUP BY calendar, holiday, ds
"""

VALID_HOLIDAY_CALENDAR_SQL = f"SELECT * FROM ({VALID_HOLIDAY_CALENDAR_BODY}) v"

MASK_KNOWN_ANOMALIES_SQL = f"""
WITH bad AS (
    SELECT DISTINCT series_id, try_strptime(ds, '%Y-%m-%d %H:%M:%S') AS ds FROM anomaly_times
    WHERE regexp_full_match(ds, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
)
SELECT r.series_id, r.ds, CASE WHEN b.ds IS NULL THEN r.y END AS y, b.ds IS NOT NULL AS masked
FROM ({RESOLVED_POINTS_BODY}) r LEFT JOIN bad b ON r.series_id = b.series_id AND r.ds = b.ds
"""

SERIES_PROFILE_SQL = f"""
WITH r AS ({RESOLVED_POINTS_BODY}),
o AS (SELECT *, LAG(ds) OVER (PARTITION BY series_id ORDER BY ds) AS prev_ds,
             ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY ds DESC) AS back FROM r)
SELECT series_id, MIN(ds) AS first_ds, MAX(ds) AS last_ds,
       CAST(FLOOR((epoch_us(MAX(ds)) - epoch_us(MIN(ds))) / 86400000000.0) AS BIGINT) AS span_days,
       COUNT(*) AS points, COUNT(y) AS valid_points,
       MAX(CASE WHEN back = 1 THEN epoch(ds) - epoch(prev_ds) END)::BIGINT AS last_step_seconds,
       AVG(ABS(y)) AS mean_abs_y, AVG(ABS(y)) < 1 AS ratio_like
FROM o GROUP BY series_id
"""

SMOOTHED_BODY = f"""
    SELECT series_id, t, ds, sma FROM (
        SELECT series_id, ds,
               ROW_NUMBER() OVER w - 1 AS t,
               AVG(y) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma
        FROM ({CLEAN_POINTS_BODY}) c
        WINDOW w AS (PARTITION BY series_id ORDER BY ds)
    ) s WHERE t >= 4
"""

SMOOTHED_SERIES_SQL = f"SELECT * FROM ({SMOOTHED_BODY}) s"

DETRENDED_BODY = f"""
    SELECT series_id, t, ds, sma, slope, sma - slope * t AS detrended FROM (
        SELECT *, regr_slope(sma, t) OVER (PARTITION BY series_id) AS slope,
               COUNT(*) OVER (PARTITION BY series_id) AS rows_n
        FROM ({SMOOTHED_BODY}) s
    ) d WHERE rows_n >= 2
"""

DETRENDED_SERIES_SQL = f"SELECT * FROM ({DETRENDED_BODY}) d"

# The discrete Fourier transform written out as sums (quadratic per series).
PERIODOGRAM_BODY = f"""
    SELECT d.series_id, k.k::INTEGER AS k, d.n_rows / k.k AS period,
           POWER(SUM(d.detrended * cos(2 * pi() * d.j * k.k / d.n_rows)), 2)
           + POWER(SUM(d.detrended * sin(2 * pi() * d.j * k.k / d.n_rows)), 2) AS power
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY t) - 1 AS j,
                 COUNT(*) OVER (PARTITION BY series_id) AS n_rows FROM ({DETRENDED_BODY}) x) d
    JOIN (SELECT series_id, UNNEST(range(1, CAST(FLOOR(COUNT(*) / 2) AS BIGINT) + 1)) AS k
          FROM ({DETRENDED_BODY}) y GROUP BY series_id) k ON d.series_id = k.series_id
    GROUP BY d.series_id, k.k, d.n_rows
"""

PERIODOGRAM_SQL = f"SELECT * FROM ({PERIODOGRAM_BODY}) p"

SENSITIVITY_CHECK_SQL = f"""
WITH c AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS t,
                  ABS(y - LAG(y) OVER (PARTITION BY series_id ORDER BY ds)) AS step,
                  MAX(ds) OVER (PARTITION BY series_id) AS max_ds
           FROM ({CLEAN_POINTS_BODY}) p),
s AS (SELECT series_id, MAX(ds) AS ds, arg_max(y, ds) AS y, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE ds > max_ds - INTERVAL 365 DAY AND ds <= max_ds) AS periods_cycle,
             quantile_cont(step, 0.9) AS sen_threshold
      FROM c GROUP BY series_id)
SELECT s.series_id, s.ds, s.y, s.periods_cycle,
       CASE WHEN s.periods_cycle < s.n THEN s.y - b.y END AS diff_cycle, s.sen_threshold,
       CASE WHEN s.periods_cycle < s.n AND ABS(s.y - b.y) > s.sen_threshold THEN 1 ELSE 0 END AS sen_anomaly
FROM s LEFT JOIN c b ON b.series_id = s.series_id AND b.t = s.n - 1 - s.periods_cycle
"""

FORECAST_ROWS_BODY = f"""
    SELECT * FROM (SELECT series_id, ds, y, LAG(y) OVER (PARTITION BY series_id ORDER BY ds) AS yhat
                   FROM ({CLEAN_POINTS_BODY}) c) f WHERE yhat IS NOT NULL
"""

FORECAST_FIT_ERROR_SQL = f"""
SELECT series_id, AVG(CASE WHEN y <> 0 THEN ABS(yhat / y - 1) END) AS mape,
       COUNT(*) FILTER (WHERE y <> 0) AS points_used
FROM ({FORECAST_ROWS_BODY}) f GROUP BY series_id
"""

RESIDUAL_FEATURES_BODY = f"""
    SELECT series_id, ds, y, yhat,
           CASE WHEN level < 1 THEN y * 100 ELSE y END AS y1,
           CASE WHEN level < 1 THEN POWER((y - yhat) * 100, 2) ELSE POWER(y - yhat, 2) END AS delta2
    FROM (SELECT *, AVG(ABS(y)) OVER (PARTITION BY series_id) AS level FROM ({FORECAST_ROWS_BODY}) f) x
"""

RESIDUAL_FEATURES_SQL = f"SELECT * FROM ({RESIDUAL_FEATURES_BODY}) r"

ADAPTIVE_EPS_BODY = f"""
    SELECT series_id, ABS(quantile_cont(delta2, 0.95)) AS eps, COUNT(*) AS points
    FROM ({RESIDUAL_FEATURES_BODY}) r GROUP BY series_id
"""

ADAPTIVE_EPS_SQL = f"SELECT * FROM ({ADAPTIVE_EPS_BODY}) e"

# Brute-force neighbour counts over all pairs of a series.
OUTLIER_FLAGS_BODY = f"""
    WITH f AS (SELECT r.*, e.eps FROM ({RESIDUAL_FEATURES_BODY}) r JOIN ({ADAPTIVE_EPS_BODY}) e USING (series_id)),
    pairs AS (SELECT a.series_id, a.ds, b.ds AS n_ds FROM f a JOIN f b
              ON a.series_id = b.series_id AND SQRT(POWER(a.y1 - b.y1, 2) + POWER(a.delta2 - b.delta2, 2)) <= a.eps),
    core AS (SELECT series_id, ds, COUNT(*) >= 10 AS is_core FROM pairs GROUP BY series_id, ds),
    near AS (SELECT p.series_id, p.ds, bool_or(c.is_core) AS near_core FROM pairs p
             JOIN core c ON c.series_id = p.series_id AND c.ds = p.n_ds GROUP BY p.series_id, p.ds)
    SELECT f.series_id, f.ds, f.y1, f.delta2, c.is_core,
           CASE WHEN c.is_core OR n.near_core THEN 0 ELSE 1 END AS outlier_pred
    FROM f JOIN core c ON c.series_id = f.series_id AND c.ds = f.ds
    JOIN near n ON n.series_id = f.series_id AND n.ds = f.ds
"""

RESIDUAL_OUTLIER_FLAGS_SQL = f"SELECT * FROM ({OUTLIER_FLAGS_BODY}) o"

LATEST_POINT_OUTLIER_VERDICT_SQL = f"""
WITH r AS ({RESIDUAL_FEATURES_BODY}), o AS ({OUTLIER_FLAGS_BODY}), e AS ({ADAPTIVE_EPS_BODY})
SELECT r.series_id, r.ds, r.y, r.yhat, r.y1, r.delta2, e.eps, o.outlier_pred
FROM r JOIN o ON o.series_id = r.series_id AND o.ds = r.ds JOIN e ON e.series_id = r.series_id
WHERE r.ds = (SELECT MAX(ds) FROM r r2 WHERE r2.series_id = r.series_id)
"""

HOLIDAY_FEATURES_SQL = f"""
WITH cfg AS ({EFFECTIVE_MONITOR_CONFIG_BODY}), hol AS ({VALID_HOLIDAY_CALENDAR_BODY}),
ex AS (SELECT calendar, holiday, CAST(o AS INTEGER) AS "offset", ds + CAST(o AS INTEGER) AS day
       FROM hol, UNNEST(range(lower_window, upper_window + 1)) AS u(o))
SELECT c.series_id, c.ds, ex.holiday, ex."offset"
FROM ({CLEAN_POINTS_BODY}) c JOIN cfg ON cfg.series_id = c.series_id
JOIN ex ON ex.calendar = cfg.calendar AND ex.day = CAST(c.ds AS DATE)
"""

FUTURE_SPINE_SQL = f"""
WITH r AS ({RESOLVED_POINTS_BODY}), cfg AS ({EFFECTIVE_MONITOR_CONFIG_BODY}),
last AS (SELECT r.series_id, MAX(r.ds) AS last_ds, COALESCE(MAX(cfg.freq), 'D') AS freq,
                COALESCE(MAX(cfg.predict_periods), 1) AS p
         FROM r LEFT JOIN cfg ON cfg.series_id = r.series_id GROUP BY r.series_id)
SELECT series_id, ds, FALSE AS is_future FROM r
UNION ALL
SELECT series_id,
       CASE WHEN freq = 'M' THEN CAST(last_day(CAST(last_ds AS DATE) + to_months(CAST(i AS INTEGER))) AS TIMESTAMP)
            ELSE last_ds + to_days(CAST(i AS INTEGER)) END AS ds,
       TRUE AS is_future
FROM last, UNNEST(range(1, p + 1)) AS u(i)
"""

BACKTEST_WINDOWS_SQL = f"""
WITH prof AS (SELECT series_id, (epoch_us(MAX(ds)) - epoch_us(MIN(ds))) / 1e6 AS s, MAX(ds) AS last_ds
              FROM ({CLEAN_POINTS_BODY}) c GROUP BY series_id),
w AS (SELECT *, CAST(FLOOR(s / 86400) AS BIGINT) AS d,
             CASE WHEN FLOOR(s / 86400) BETWEEN 0 AND 2 THEN 90000.0
                  WHEN FLOOR(s / 86400) BETWEEN 10 AND 13 THEN 691200.0
                  WHEN FLOOR(s / 86400) BETWEEN 369 AND 699 THEN 31708800.0 END AS fixed
      FROM prof),
h AS (SELECT *, COALESCE(fixed, s / 1.9) AS initial_seconds, COALESCE(fixed, s / 4.2) AS period_seconds,
             CASE WHEN fixed IS NOT NULL THEN s - fixed ELSE s / 2.2 END AS hz FROM w)
SELECT series_id, d AS span_days, initial_seconds, period_seconds,
       CASE WHEN hz > 0 THEN hz END AS horizon_seconds,
       CASE WHEN hz > 0 THEN make_timestamp(epoch_us(last_ds) - CAST(TRUNC(hz * 1e6) AS BIGINT)) END AS cutoff,
       CASE WHEN hz > 0 THEN (CASE WHEN fixed IS NOT NULL THEN hz / s ELSE 1 - 1 / 1.9 END) END AS weight,
       COALESCE(hz > 0, FALSE) AS valid
FROM h
"""

UNFIT_SERIES_SQL = f"""
WITH r AS ({RESOLVED_POINTS_BODY}), cfg AS ({EFFECTIVE_MONITOR_CONFIG_BODY}),
s AS (SELECT series_id, MAX(ds) FILTER (WHERE y IS NOT NULL) AS last_ds,
             COUNT(y) AS points, COUNT(y) > 0 AND MIN(y) = MAX(y) AS is_constant
      FROM r GROUP BY series_id),
x AS (SELECT s.*, COALESCE(cfg.freq, 'D') AS freq FROM s LEFT JOIN cfg ON cfg.series_id = s.series_id),
y AS (SELECT series_id, freq, last_ds, points, points < 15 AS is_short, COALESCE(is_constant, FALSE) AS is_constant,
             COALESCE(CASE WHEN freq = 'M' THEN last_ds < TIMESTAMP '2026-04-30 00:00:00'
                           ELSE last_ds < TIMESTAMP '2026-05-05 00:00:00' END, FALSE) AS is_stale
      FROM x)
SELECT * FROM y WHERE is_short OR is_constant OR is_stale
"""

ORACLES = {
    "ingest_metric_points": INGEST_METRIC_POINTS_SQL,
    "conflicting_points": CONFLICTING_POINTS_SQL,
    "effective_monitor_config": EFFECTIVE_MONITOR_CONFIG_SQL,
    "valid_holiday_calendar": VALID_HOLIDAY_CALENDAR_SQL,
    "mask_known_anomalies": MASK_KNOWN_ANOMALIES_SQL,
    "series_profile": SERIES_PROFILE_SQL,
    "smoothed_series": SMOOTHED_SERIES_SQL,
    "detrended_series": DETRENDED_SERIES_SQL,
    "periodogram": PERIODOGRAM_SQL,
    "sensitivity_check": SENSITIVITY_CHECK_SQL,
    "forecast_fit_error": FORECAST_FIT_ERROR_SQL,
    "residual_features": RESIDUAL_FEATURES_SQL,
    "adaptive_eps": ADAPTIVE_EPS_SQL,
    "residual_outlier_flags": RESIDUAL_OUTLIER_FLAGS_SQL,
    "latest_point_outlier_verdict": LATEST_POINT_OUTLIER_VERDICT_SQL,
    "holiday_features": HOLIDAY_FEATURES_SQL,
    "future_spine": FUTURE_SPINE_SQL,
    "backtest_windows": BACKTEST_WINDOWS_SQL,
    "unfit_series": UNFIT_SERIES_SQL,
}
