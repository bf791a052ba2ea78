import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlens.operators import merge as M
from fundlens.operators import staging
from fundlens.plans import mart, upserts
from fundlens.sources.bucketed import BucketedTable
from fundlens.sources.tables import Tables
from tests.compare import assert_same

CUTOFFS = [None, dt.datetime(2025, 6, 1), dt.datetime(2018, 1, 1)]


@pytest.mark.parametrize("cutoff", CUTOFFS, ids=["newest", "mid", "first"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_staged_prices_upsert_equals_full_staging(spark, request, folder, cutoff, tmp_path):
    d = request.getfixturevalue(folder)
    root = str(tmp_path)
    merged = upserts.staged_prices_upsert(spark, d, cutoff, root)
    assert_same(merged, d, mart.STAGE_FUND_PRICES_SQL)
    raw = Tables(spark, d).raw_fund_prices
    cut = cutoff or upserts.newest_load(raw)
    again = M.merge_staged_prices(M.staged_table(spark, f"{root}/stg_fund_prices"), upserts._since(raw, cut))
    assert again == 0


@pytest.mark.parametrize("cutoff", CUTOFFS, ids=["newest", "mid", "first"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fact_upsert_equals_full_rebuild(spark, request, folder, cutoff, tmp_path):
    d = request.getfixturevalue(folder)
    root = str(tmp_path)
    merged = upserts.fact_upsert(spark, d, cutoff, root)
    assert_same(merged, d, mart.FUND_MONTHLY_PERFORMANCE_SQL)
    t = Tables(spark, d)
    cut = cutoff or upserts.newest_load(t.raw_fund_prices)
    again = M.merge_fact(
        M.fact_table(spark, f"{root}/fct_fund_monthly_performance"), M.staged_table(spark, f"{root}/stg_fund_prices"),
        upserts._since(t.raw_fund_prices, cut), t.raw_index_prices, t.raw_macro,
        t.raw_index_prices, t.raw_macro,
    )
    assert again == 0


@pytest.fixture()
def quotes(spark, small_dir, tmp_path):
    """A stored table of staged quotes, its rows, and one row with a changed price."""
    table = BucketedTable(spark, str(tmp_path / "stg"), M.STAGED_PRICES_DDL, M.PRICE_KEYS)
    staged = staging.stage_fund_prices(Tables(spark, small_dir).raw_fund_prices)
    table.replace(staged, buckets=24)
    one = staged.orderBy(*M.PRICE_KEYS).limit(1).withColumn("close_price", F.lit("0.5").cast("decimal(12,4)"))
    return table, staged, one


def test_merge_rewrites_only_touched_partitions(quotes):
    table, staged, one = quotes
    before = table._state()["folders"]
    assert len(before) > 8
    assert table.merge(one) == 1
    after = table._state()["folders"]
    assert before.keys() == after.keys()
    assert sum(before[p] != after[p] for p in before) == 1 == len(table.unused_folders())
    assert table.read().count() == staged.count()
    assert table.read().where("close_price = 0.5").count() == 1
    assert table.merge(one) == 0


def test_merge_reads_only_touched_partitions(quotes):
    table, _, one = quotes
    plan = table._touched(table._tagged(one, 24))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "concat_ws(/, cast(fund_bucket" in plan


def test_merge_keeps_the_stored_bucket_count(spark, quotes):
    table, staged, _ = quotes
    again = BucketedTable(spark, table.path, M.STAGED_PRICES_DDL, M.PRICE_KEYS)
    assert again.merge(staged.withColumn("volume_rub", F.lit("1").cast("decimal(16,2)"))) > 0
    assert again.read().count() == staged.count()


def test_merge_that_stops_halfway_changes_nothing(quotes, monkeypatch):
    table, staged, one = quotes

    def stop(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(table.files, "publish_text", stop)
        with pytest.raises(OSError):
            table.merge(one)
    assert table.read().exceptAll(staged.select(*table.columns)).isEmpty()
    assert table.read().count() == staged.count()
    assert table.merge(one) == 1
