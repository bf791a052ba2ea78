"""Loads keep what they return, and records survive keys in mixed case."""

import logging

import pytest
from pyspark.sql import functions as F

from fundlens.functions.numeric import money
from fundlens.operators.search import fund_search
from fundlens.plans import loads, quality
from fundlens.sources import history as H
from fundlens.sources.payloads import decode_json_block
from fundlens.sources.tables import Tables
from fundlens.sources.warehouse import Warehouse


@pytest.mark.parametrize("table, load, expected", [
    ("raw_index_prices", loads.index_price_load, lambda t: loads.index_load_rows(t.history_payloads)),
    ("raw_macro", loads.macro_load, lambda t: loads.macro_load_rows(t.macro_payloads)),
])
def test_loads_store_their_rows_and_log_the_count(spark, small_dir, tmp_path, caplog, table, load, expected):
    caplog.set_level(logging.INFO)
    found = sorted(map(repr, load(spark, small_dir, warehouse_root=str(tmp_path)).collect()))
    assert found == sorted(map(repr, expected(Tables(spark, small_dir)).collect()))
    assert f"{table}: {len(found)} rows written" in caplog.messages
    before = getattr(Tables(spark, small_dir), table).count()
    assert Warehouse(spark, small_dir, str(tmp_path)).raw(table).count() == before + len(found)


@pytest.mark.parametrize("load", [loads.index_price_load, loads.macro_load])
def test_a_second_run_returns_only_its_own_rows(spark, small_dir, tmp_path, load):
    first, second = (sorted(map(repr, load(spark, small_dir, warehouse_root=str(tmp_path)).collect())) for _ in range(2))
    assert first == second and first


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_run_report_counts_what_the_loads_store(spark, request, tmp_path, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = {(r.table_name, r.target): (r.status, r.rows_written) for r in
            loads.load_run_report(spark, tables_dir, warehouse_root=str(tmp_path / "run")).collect()}
    t, wh = Tables(spark, tables_dir), Warehouse(spark, tables_dir, str(tmp_path / "run"))
    registry, as_of = wh.raw("raw_fund_info"), loads.run_date(t.history_payloads)
    plan = loads.I.incremental_load_plan(registry, t.raw_fund_prices, as_of).collect()
    assert {target for table, target in rows if table == "raw_fund_prices"} == {p.ticker for p in plan}
    outcomes = {}  # per ticker and start, the fetch made last
    for r in H.fetch_outcomes(H.page_reads(t.history_payloads.where("market = 'shares'"))).orderBy("fetched_at").collect():
        outcomes[r.requested_secid.strip().upper(), r.from_date] = r.complete
    for p in plan:
        status, written = rows["raw_fund_prices", p.ticker]
        done = outcomes.get((p.ticker, str(p.from_date)), False)
        assert status == ("current" if p.mode == "skip" else "loaded" if done else "failed")
        assert status == "loaded" or written == 0
    for table in ("raw_fund_prices", "raw_index_prices", "raw_macro"):
        added = wh.raw(table).count() - getattr(t, table).count()
        assert added == sum(n for (name, _), (_, n) in rows.items() if name == table)
    assert rows["raw_fund_info", "registry"] == ("loaded", registry.count())
    assert {s for (name, _), (s, _) in rows.items() if name == "raw_macro"} == {"loaded", "failed"}


def test_quality_report_marks_the_run(spark, small_dir, tmp_path):
    rows = quality.quality_report(spark, small_dir, str(tmp_path)).collect()
    status = Warehouse(spark, small_dir, str(tmp_path)).snapshot("run_status").first()["status"]
    assert len(rows) == 8 and status == ("succeeded" if all(r.passed for r in rows) else "failed")


def test_half_cents_round_up(spark):
    row = spark.sql("select 1.005D as a, 1000D as b, 100000D as c, 0.97886475D as d")
    assert row.select(money("a", F.lit(1.0)), money("c", "d")).first()[:] == (1.01, 97886.48)


def test_records_with_a_key_in_two_spellings(spark):
    # Made-up response.
    body = '[{"x": 1}, {"history": [{"SECID": "A", "secid": "B", "CLOSE": 1.50}, {"SecId": "C"}]}]'
    rows = decode_json_block(spark.createDataFrame([(1, body)], "payload_id long, body string"), "history").collect()
    assert [set(r.record) for r in rows] == [{"secid", "close"}, {"secid"}]
    assert rows[0].record["secid"] in "AB" and rows[1].record["secid"] == "C"


def test_repeated_terms_each_get_their_funds(spark):
    catalog = spark.createDataFrame([(f"T{i:02d}", f"Фонд {i}") for i in range(20)], "fund_ticker string, fund_name string")
    terms = spark.createDataFrame([(i, " фонд ") for i in range(50)] + [(99, "t1")], "term_id long, term string")
    found = fund_search(terms, catalog).groupBy("term_id").agg(F.sort_array(F.collect_list("fund_ticker"))).collect()
    first = [f"T{i:02d}" for i in range(8)]
    assert dict(map(tuple, found)) == {i: first for i in range(50)} | {99: [f"T{i}" for i in range(10, 18)]}
