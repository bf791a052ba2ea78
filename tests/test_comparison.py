"""Comparisons of funds and the upkeep of stored prices against their SQL, plain Python and their laws."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundlens.functions import numeric as N
from fundlens.operators import comparison as C
from fundlens.operators import incremental, staging, upkeep as U
from fundlens.plans import comparison, loads, upkeep
from fundlens.sources.tables import Tables
from fundlens.sources.warehouse import Warehouse
from tests import reference_payloads as ref
from tests.compare import assert_same, normalised

JOBS = [
    (comparison.fund_risk_report, comparison.FUND_RISK_REPORT_SQL),
    (comparison.similar_funds, comparison.SIMILAR_FUNDS_SQL),
    (comparison.scenario_peer_rank, comparison.SCENARIO_PEER_RANK_SQL),
    (comparison.leaderboard_backtest, comparison.LEADERBOARD_BACKTEST_SQL),
    (upkeep.raw_price_compaction, upkeep.RAW_PRICE_COMPACTION_SQL),
    (upkeep.fact_restatements, upkeep.FACT_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_its_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_tiles_compare_all_pairs(spark, mid_dir):
    t = Tables(spark, mid_dir)
    fact, registry = comparison.fact_of(t), comparison.registry_of(t)
    whole, tiled = (C.similar_funds(fact, registry, tile=tile).collect() for tile in (512, 5))
    assert sorted(whole) == sorted(tiled) and whole


def test_peers_are_counted_over_all_tiles(spark, mid_dir):
    t = Tables(spark, mid_dir)
    fact = comparison.fact_of(t).cache()
    whole, tiled = (C.scenario_peer_rank(fact, t.scenarios, tile=tile).collect() for tile in (16_384, 5))
    assert sorted(whole) == sorted(tiled) and whole


def test_returns_round_like_spark(spark):
    products = [1.1 * 1.0005, 1.00005, 0.99995, 1.0, 0.0, 1.23454999996, 1.23454999994, 0.9 * 1.0005, 3.00015, 1234.56785]
    rows = spark.createDataFrame([(p,) for p in products], "p double").select(N.product_return("p").alias("r")).collect()
    assert C.ten_thousandths(np.array(products)).tolist() == [int(r.r * 10_000) for r in rows]


def test_gaps(spark, mid_dir, odd_dir, tmp_path):
    for folder in (mid_dir, odd_dir):
        t = Tables(spark, folder)
        assert_same(U.price_gaps(t.raw_fund_prices, incremental.distinct_tickers(t.raw_fund_info)), folder, upkeep.PRICE_GAPS_SQL)
    plan = {tuple(r) for r in upkeep.price_gap_plan(spark, mid_dir, warehouse_root=str(tmp_path)).collect()}
    rows = Warehouse(spark, mid_dir, str(tmp_path)).raw("raw_fund_prices").select("secid", "tradedate").distinct().collect()
    days = defaultdict(set)
    for r in rows:
        days[r.secid.strip().upper()].add(dt.date.fromisoformat(r.tradedate))
    market, expected = sorted(set().union(*days.values())), set()
    for ticker in {r.ticker for r in incremental.distinct_tickers(Tables(spark, mid_dir).raw_fund_info).collect()} & set(days):
        run: list[dt.date] = []
        for day in (d for d in market if min(days[ticker]) <= d <= max(days[ticker])):
            if day not in days[ticker]:
                run.append(day)
            elif run:
                expected.add((ticker, run[0], run[-1], len(run)))
                run = []
    assert plan == expected and plan


def test_compaction_replaces_base_and_batches_and_changes_no_result(spark, small_dir, tmp_path):
    wh = Warehouse(spark, small_dir, str(tmp_path))
    wh.append("raw_fund_prices", wh.raw("raw_fund_prices").limit(50))

    def results():
        raw = wh.raw("raw_fund_prices")
        last = incremental.ingest_checkpoints(raw).drop("rows")
        return [sorted(map(repr, df.collect())) for df in (staging.stage_fund_prices(raw), last)]

    before, kept = results(), upkeep.raw_price_compaction(spark, small_dir, str(tmp_path)).collect()
    assert results() == before and len(kept) == wh.raw("raw_fund_prices").count()
    again = upkeep.raw_price_compaction(spark, small_dir, str(tmp_path)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, kept))
    wh.append("raw_fund_prices", wh.raw("raw_fund_prices").limit(7))  # later loads still count
    assert wh.raw("raw_fund_prices").count() == len(kept) + 7


def test_nothing_is_restated_after_the_last_load(spark, small_dir):
    assert upkeep.fact_restatements(spark, small_dir, dt.datetime(2040, 1, 1, tzinfo=dt.timezone.utc)).isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_registry_versions(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    fetched = {p.payload_id: p.fetched_at.date() for p in ref.table(tables_dir, "listing_payloads").itertuples()}
    entries: dict = {}
    for payload, _, secid, *values, fund in sorted(ref.listing(tables_dir), key=lambda r: r[:2]):
        if fund and secid:
            level = values.pop()
            entry = (*[None if v is None else v.strip(" ") for v in values], None if level is None else int(level))
            entries[secid.strip(" ").upper(), fetched[payload]] = entry
    expected: list[list] = []
    for (ticker, day), entry in sorted(entries.items(), key=lambda e: e[0]):
        if expected and expected[-1][0] == ticker and tuple(expected[-1][3:]) == entry:
            expected[-1][2] = day
        else:
            expected.append([ticker, day, day, *entry])
    assert normalised(loads.registry_history(spark, tables_dir).collect()) == normalised(expected) and expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_field_profile(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = []
    for source, block in (("listing_payloads", "securities"), ("history_payloads", "history")):
        totals, kinds, names = Counter(), Counter(), set()
        for p in ref.table(tables_dir, source).itertuples():
            for record in ref.block(p.body, block)[0] or []:
                if isinstance(record, dict):
                    totals[p.fetched_at.date()] += 1
                    for name, value in {k.lower(): v for k, v in record.items()}.items():
                        kind = ("texts" if isinstance(value, str) else "nulls" if value is None else
                                "others" if isinstance(value, (bool, list, dict)) else "numbers")
                        kinds[p.fetched_at.date(), name, kind] += 1
                        names.add(name)
        for day, records in totals.items():
            for name in names:
                found = [kinds[day, name, kind] for kind in ("texts", "numbers", "nulls", "others")]
                expected.append((source, day, name, records, *found, records - sum(found)))
    assert normalised(loads.source_field_profile(spark, tables_dir).collect()) == normalised(expected) and expected
