import pytest

from fundlens.plans import mart
from tests.compare import assert_same

CASES = [
    ("stage_fund_info", mart.stage_fund_info, mart.STAGE_FUND_INFO_SQL),
    ("stage_fund_prices", mart.stage_fund_prices, mart.STAGE_FUND_PRICES_SQL),
    ("stage_index_prices", mart.stage_index_prices, mart.STAGE_INDEX_PRICES_SQL),
    ("stage_macro", mart.stage_macro, mart.STAGE_MACRO_SQL),
    ("dedup_latest", mart.dedup_latest, mart.DEDUP_LATEST_SQL),
    ("month_end_price", mart.month_end_price, mart.MONTH_END_PRICE_SQL),
    ("monthly_volume", mart.monthly_volume, mart.MONTHLY_VOLUME_SQL),
    ("fund_monthly_return", mart.fund_monthly_return, mart.FUND_MONTHLY_RETURN_SQL),
    ("month_end_index", mart.month_end_index, mart.MONTH_END_INDEX_SQL),
    ("index_monthly_return", mart.index_monthly_return, mart.INDEX_MONTHLY_RETURN_SQL),
    ("monthly_inflation", mart.monthly_inflation, mart.MONTHLY_INFLATION_SQL),
    ("join_monthly_context", mart.join_monthly_context, mart.JOIN_MONTHLY_CONTEXT_SQL),
    ("real_return_and_alpha", mart.real_return_and_alpha, mart.REAL_RETURN_AND_ALPHA_SQL),
    ("fund_monthly_performance", mart.fund_monthly_performance, mart.FUND_MONTHLY_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_duckdb_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)
