"""Metric-monitor jobs against reference SQL, on the regular and the dirty tables."""

import pytest

from tests.compare import assert_same, duck
from vigil.plans import forecasting, monitor
from vigil.plans import monitor_sql as Q

JOBS = {
    "ingest_metric_points": monitor.ingest_metric_points,
    "conflicting_points": monitor.conflicting_points,
    "effective_monitor_config": monitor.effective_monitor_config,
    "valid_holiday_calendar": monitor.valid_holiday_calendar,
    "mask_known_anomalies": monitor.mask_known_anomalies,
    "series_profile": monitor.series_profile,
    "smoothed_series": monitor.smoothed_series,
    "detrended_series": monitor.detrended_series,
    "periodogram": monitor.periodogram,
    "sensitivity_check": monitor.sensitivity_check,
    "forecast_fit_error": monitor.forecast_fit_error,
    "residual_features": monitor.residual_features,
    "adaptive_eps": monitor.adaptive_eps,
    "residual_outlier_flags": monitor.residual_outlier_flags,
    "latest_point_outlier_verdict": monitor.latest_point_outlier_verdict,
    "holiday_features": forecasting.holiday_features,
    "future_spine": forecasting.future_spine,
    "backtest_windows": forecasting.backtest_windows,
    "unfit_series": monitor.unfit_series,
}
# Spectral powers come from an FFT on one side and explicit sums on the
# other, so they are compared to fewer significant digits.
DIGITS = {"periodogram": 6, "detrended_series": 7}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_monitor_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, data_dir)
    assert_same(df, duck(data_dir), Q.ORACLES[name], digits=DIGITS.get(name, 9))
