"""Exposure reports against reference SQL, on the regular and the dirty tables."""

import pytest

from tests.compare import assert_same, duck
from vigil.plans import ranking as R
from vigil.plans import ranking_sql as Q

SMALL = {"min_query": 3, "k": 5, "min_total": 50}

CASES = [
    ("valid_exposures", Q.VALID_EXPOSURES_SQL, {}),
    ("exposure_stats", Q.EXPOSURE_STATS_SQL, {}),
    ("keyword_daily_volume", Q.KEYWORD_DAILY_VOLUME_SQL, {"min_query": 3}),
    ("keyword_sku_rank", Q.KEYWORD_SKU_RANK_SQL, {"min_query": 3, "k": 5}),
    ("keyword_sku_rank", Q.KEYWORD_SKU_RANK_SQL, {"min_query": 1000, "k": 500}),
    ("keyword_variants", Q.KEYWORD_VARIANTS_SQL, {}),
    ("sku_attribute_snapshot", Q.SKU_ATTRIBUTE_SNAPSHOT_SQL, {}),
    ("sku_picture_snapshot", Q.SKU_PICTURE_SNAPSHOT_SQL, {}),
    ("sku_dim_conflicts", Q.SKU_DIM_CONFLICTS_SQL, {}),
    ("brand_exposure_share", Q.BRAND_EXPOSURE_SHARE_SQL, {}),
    ("category_exposure_share", Q.CATEGORY_EXPOSURE_SHARE_SQL, {}),
    ("sku_exposure_daily", Q.SKU_EXPOSURE_DAILY_SQL, {"min_query": 3, "k": 5}),
    ("rank_change_between_days", Q.RANK_CHANGE_BETWEEN_DAYS_SQL, {"min_query": 3, "k": 5}),
    ("ranking_dropouts", Q.RANKING_DROPOUTS_SQL, {"min_query": 3, "k": 5}),
    ("ranking_history_summary", Q.RANKING_HISTORY_SUMMARY_SQL, {"min_query": 3, "k": 5}),
    ("first_exposure_per_view", Q.FIRST_EXPOSURE_PER_VIEW_SQL, {}),
    ("exposure_share_first_view", Q.EXPOSURE_SHARE_FIRST_VIEW_SQL, {}),
    ("search_log_quality", Q.SEARCH_LOG_QUALITY_SQL, {}),
    ("keyword_volume_series", Q.KEYWORD_VOLUME_SERIES_SQL, {"min_total": 50}),
    ("exposure_share_report_daily", Q.EXPOSURE_SHARE_REPORT_DAILY_SQL, {}),
    ("exposure_ranking_daily", Q.EXPOSURE_RANKING_DAILY_SQL, {"min_query": 3, "k": 5}),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,params", CASES, ids=[f"{c[0]}-{i}" for i, c in enumerate(CASES)])
def test_report_matches_sql(spark, data_root, folder, name, sql, params):
    data_dir = f"{data_root}/{folder}"
    df = getattr(R, name)(spark, data_dir, **params)
    sql_params = {**Q.REPORT_SQL_DEFAULTS, **params}
    assert_same(df, duck(data_dir), sql.format(**sql_params))


def test_reach_estimates_are_close(spark, sf01):
    approx = R.keyword_reach_approx(spark, sf01)
    exact = R.keyword_daily_volume(spark, sf01)
    rows = approx.join(exact, ["dt", "query"]).collect()
    assert rows
    for r in rows:
        for est, true in ((r["approx_sku_cnt"], r["sku_cnt"]), (r["approx_pv_cnt"], r["pv_cnt"])):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.1 * true
