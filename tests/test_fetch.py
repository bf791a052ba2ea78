"""Fetching: the replay of logged answers against the live client, and recovery against plain search."""

import json
import time

import pytest

from fundlens.plans import loads
from fundlens.sources import fetching
from fundlens.sources.tables import Tables


def logged(tables_dir_tables: Tables) -> dict:
    return {(a.request_id, a.page_start, a.attempt): (a.status, a.body) for a in tables_dir_tables.source_answers.collect()}


def transport_of(answers: dict):
    """A made-up service that gives the logged answers; NULL and missing ones are silence."""
    def transport(request, start, attempt):
        return answers.get((request["request_id"], start, attempt))
    return transport


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_replay_reads_what_a_client_would(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    t = Tables(spark, tables_dir)
    live = fetching.fetch_live(t.source_requests, transport_of(logged(t)), pause_s=0, retry_wait_s=0)
    replay = loads.live_source_fetch(spark, tables_dir)
    assert live.columns == replay.columns
    rows = sorted(map(repr, replay.collect()))
    assert rows == sorted(map(repr, live.collect())) and len(set(rows)) == len(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_recovery_is_the_first_later_fetch_that_covers_the_range(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    t = Tables(spark, tables_dir)
    transport, fetches = transport_of(logged(t)), []
    for r in t.source_requests.where("source in ('shares', 'index')").collect():
        last = list(fetching._fetched(r.asDict(), transport, 3, 0, 0))[-1]
        fetches.append((r, r.ticker.strip().upper(), None if last[2] else last[0]))
    expected = {}
    for r, ticker, failed_page in fetches:
        if failed_page is not None:
            later = [(o.requested_at, o.request_id) for o, other, failed in fetches
                     if failed is None and (o.source, other) == (r.source, ticker) and o.requested_at > r.requested_at
                     and o.from_date <= r.from_date and o.till_date >= r.till_date]
            at, by = min(later, default=(None, None))
            expected[r.request_id] = (r.source, ticker, r.from_date, r.till_date, failed_page, by, at)
    found = {r[0]: (*r[1:3], str(r[3]), str(r[4]), *r[5:]) for r in loads.failed_fetch_recovery(spark, tables_dir).collect()}
    assert found == expected and expected


def test_ties_and_ranges_of_a_busy_ticker(spark):
    rows = [(1, "2024-01-01", "2024-01-10", 0, 1), (2, "2024-01-02", "2024-01-10", None, 2), (3, "2024-01-01", "2024-01-09", None, 2),
            (5, "2024-01-01", "2024-01-11", None, 3), (4, "2023-12-01", "2024-01-10", None, 3), (6, "2024-01-01", "2024-01-10", None, 4),
            (7, "2024-01-01", "2024-01-10", 100, 3), (8, "2024-01-05", "2024-01-06", 0, 4)]
    fetches = spark.createDataFrame(rows, "request_id long, a string, b string, failed_page int, at int").selectExpr(
        "request_id", "'shares' as source", "'T' as ticker", "date(a) as from_date", "date(b) as till_date", "failed_page",
        "timestamp_seconds(at) as requested_at")
    assert {r.request_id: r.recovered_by for r in fetching.with_recovery(fetches).collect()} == {1: 4, 7: 6, 8: None}


def test_live_fetches_pause_and_stop(spark, monkeypatch):
    waits: list[float] = []
    monkeypatch.setattr(time, "sleep", waits.append)
    sizes, asked = {"A0": 0, "A100": 100, "A250": 250}, []

    def transport(request, start, attempt):  # a made-up history service; its third page answers at the third attempt
        asked.append((request["ticker"], start, attempt))
        if start == 200 and attempt < 3:
            raise ConnectionError("made-up outage")
        return 200, json.dumps([{"history": [{}] * max(0, min(100, sizes[request["ticker"]] - start))}])

    for ticker, pages in (("A0", 1), ("A100", 2), ("A250", 3)):
        request = {"request_id": 1, "source": "shares", "ticker": ticker}
        assert [p[:3] for p in fetching._fetched(request, transport, 3, 0.2, 5)] == [
            (i * 100, 3 if i == 2 else 1, True) for i in range(pages)]
    assert waits == [0.2, 0.2, 0.2, 5, 5]
    silent = list(fetching._fetched({"source": "listing"}, lambda *_: None, 3, 0, 0))
    assert silent == [(0, 3, False, 0, None)]
