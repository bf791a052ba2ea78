"""Edge cases on small hand-made inputs. All tickers, prices and payloads are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundlens.operators import incremental as I
from fundlens.operators import returns as R
from fundlens.operators import staging
from fundlens.plans import loads
from fundlens.sources import payloads as P
from fundlens.sources.tables import SCHEMAS

T1 = dt.datetime(2024, 5, 1, 6)


def _prices(spark, rows):
    return spark.createDataFrame(
        [(s, d, None, None, None, c, None, v, t, i) for i, (s, d, c, v, t) in enumerate(rows)],
        SCHEMAS["raw_fund_prices"])


@pytest.mark.parametrize("bad", ["", "7,44", "100000000", "abc"])
def test_bad_close_fails_when_strict_and_is_null_when_lenient(spark, bad):
    raw = _prices(spark, [("AAAA", "2024-01-31", bad, "1", T1)])
    with pytest.raises(Exception):
        staging.stage_fund_prices(raw).collect()
    lenient = staging.stage_fund_prices(raw, strict=False).collect()
    assert [r.close_price for r in lenient] == [None]


def test_zero_previous_price_fails_when_strict(spark):
    raw = _prices(spark, [("AAAA", "2024-01-31", "0", "1", T1), ("AAAA", "2024-02-29", "5", "1", T1)])
    with pytest.raises(PySparkException):
        R.fund_returns(raw).collect()
    lenient = {r.report_month: r.nominal_return for r in R.fund_returns(raw, strict=False).collect()}
    assert lenient[dt.date(2024, 2, 1)] is None


def test_same_load_time_higher_position_wins(spark):
    raw = spark.createDataFrame(
        [("AAAA", "2024-01-31", None, None, None, "10", None, "1", T1, 5),
         ("AAAA", "2024-01-31", None, None, None, "11", None, "1", T1, 9),
         ("AAAA", "2024-01-31", None, None, None, "12", None, "1", T1, 7)],
        SCHEMAS["raw_fund_prices"])
    assert [r.close_price for r in staging.stage_fund_prices(raw).collect()] == [D("11.0000")]


def test_null_index_close_on_month_end_nulls_two_returns(spark):
    rows = [("RXIDX", "2024-01-31", "100"), ("RXIDX", "2024-02-28", "110"), ("RXIDX", "2024-02-29", None),
            ("RXIDX", "2024-03-29", "121"), ("RXIDX", "2024-04-30", "133.1")]
    raw = spark.createDataFrame(
        [(s, d, None, None, None, c, None, None, T1, i) for i, (s, d, c) in enumerate(rows)], SCHEMAS["raw_index_prices"])
    got = {r.report_month.month: r.index_return for r in R.benchmark_returns(raw).collect()}
    assert got == {1: None, 2: None, 3: None, 4: D("0.1000")}


def test_checkpoint_today_yesterday_and_none(spark):
    today = dt.date(2024, 6, 10)
    registry = spark.createDataFrame(
        [(t, None, None, None, None, T1, i) for i, t in enumerate(["TODAY", "YDAY", "NONE", " tab\t"])],
        SCHEMAS["raw_fund_info"])
    raw = _prices(spark, [("TODAY", "2024-06-10", None, None, T1), ("YDAY", "2024-06-09", "1", None, T1),
                          ("tab", "2024-06-01", "1", None, T1)])
    plan = {r.ticker: r for r in I.incremental_load_plan(registry, raw, today).collect()}
    assert plan["TODAY"].mode == "skip"
    assert (plan["YDAY"].mode, plan["YDAY"].from_date, plan["YDAY"].to_date) == ("incremental", today, dt.date(2024, 6, 9))
    assert (plan["NONE"].mode, plan["NONE"].from_date) == ("backfill", dt.date(2018, 1, 1))
    assert plan["TAB"].mode == "incremental"


def test_json_payload_shapes(spark):
    bodies = [
        (1, '{"history": [{"SECID": "A", "TRADEDATE": "2024-01-02", "CLOSE": 1.5}]}'),
        (2, '[{}, {"history": [{"secid": "B", "tradedate": "2024-01-03", "close": null}]}]'),
        (3, '[{"charsetinfo": {}}, {"marketdata": []}]'),
        (4, '[{"history": [{"SECID": "C", "TRADEDATE"'),
        (5, '[{}, {"history": []}]'),
    ]
    df = spark.createDataFrame(bodies, "payload_id bigint, body string")
    got = {(r.payload_id, r.pos): r.record for r in P.decode_json_block(df, "history").collect()}
    assert got == {(1, 0): {"secid": "A", "tradedate": "2024-01-02", "close": "1.5"},
                   (2, 0): {"secid": "B", "tradedate": "2024-01-03", "close": None}}
    problems = {r.payload_id: r.reason for r in P.payload_problems(
        "history_payloads", df.withColumn("fetched_at", F.lit(T1)), "json", "history").collect()}
    assert problems == {3: "no_block", 4: "unparsable"}


def test_macro_xml_fields(spark):
    body = ('<?xml version="1.0"?><s:Envelope xmlns:s="urn:x"><s:Body><R xmlns="urn:y"><InflationXMLResult>'
            '<D><RI><DTS> 01.2024 </DTS><KeyRate>16.00</KeyRate><infVal> </infVal></RI>'
            '<RI><KeyRate>1</KeyRate></RI><RI><DTS>02.2024</DTS><KeyRate/><AimVal>4.00</AimVal></RI></D>'
            '</InflationXMLResult></R></s:Body></s:Envelope>')
    df = spark.createDataFrame([(1, body), (2, body[:120]), (3, "<a><b/></a>")], "payload_id bigint, body string")
    got = [tuple(r) for r in P.macro_records(df).orderBy("pos").collect()]
    assert got == [(1, 0, "2024-01-01", "16.00", "", None), (1, 2, "2024-02-01", None, None, "4.00")]


def test_macro_xml_markup(spark):
    # Made-up response: a commented-out record, CDATA, attributes, an empty record and character references.
    body = ('<E><InflationXMLResult a="1"><!-- <RI><DTS>09.2023</DTS></RI> --><RI z="1"/>'
            '<RI n="2"><DTS><![CDATA[01.2024]]></DTS><KeyRate u="%">1<!-- x -->6</KeyRate><infVal>&#55;.4</infVal></RI>'
            '</InflationXMLResult></E>')
    df = spark.createDataFrame([(1, body), (2, None), (3, "<!-- <InflationXMLResult/> --><a/>")], "payload_id bigint, body string")
    assert [tuple(r) for r in P.macro_records(df).collect()] == [(1, 1, "2024-01-01", "16", "7.4", None)]
    problems = P.payload_problems("macro_payloads", df.withColumn("fetched_at", F.lit(T1)), "xml").collect()
    assert {r.payload_id: r.reason for r in problems} == {2: "unparsable", 3: "no_block"}


def test_json_repeated_keys_keep_the_last_value(spark):
    # Made-up response.
    body = '[{"history": [{"SECID": "A", "CLOSE": 1, "CLOSE": 2}]}]'
    df = spark.createDataFrame([(1, body), (2, body + " x")], "payload_id bigint, body string")
    assert [tuple(r) for r in P.decode_json_block(df, "history").collect()] == [(1, 0, {"secid": "A", "close": "2"})]
    assert spark.conf.get(P.REPEATED_KEYS) == "false"


def test_empty_registry_batch_keeps_old_snapshot(spark):
    listing = spark.createDataFrame(
        [(1, T1, '[{}, {"securities": [{"SECID": "ZZZ", "SECNAME": "Завод", "SHORTNAME": "Завод"}]}]'),
         (2, T1, '[{}, {"securities": []}]')], SCHEMAS["listing_payloads"])
    old = spark.createDataFrame([("OLD", "Фонд", None, None, "1", T1, 0)], SCHEMAS["raw_fund_info"])
    assert loads.new_registry_snapshot(listing) is None
    assert [r.secid for r in loads.refreshed_registry(listing, old).collect()] == ["OLD"]
