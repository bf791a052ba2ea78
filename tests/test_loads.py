import pytest
from pyspark.sql import functions as F

from fundlens.plans import loads, mart
from fundlens.sources.warehouse import Warehouse
from tests import reference_payloads as ref

FOLDERS = ["small_dir", "odd_dir"]


def _norm_rows(rows):
    return sorted(
        [tuple(ref.by_value(v) if isinstance(v, str) or v is None else v for v in r) for r in rows],
        key=repr,
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_json_block(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = [(r.payload_id, r.pos, {k: ref.by_value(v) for k, v in r.record.items()})
           for r in loads.decode_json_block(spark, d).collect()]
    want = [(p, i, {k: ref.by_value(v) for k, v in rec.items()}) for p, i, rec in ref.decode(d, "history_payloads", "history")]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_decoders(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = ref.listing(d)
    flags = [tuple(r) for r in loads.filter_funds_by_keyword(spark, d).collect()]
    assert _norm_rows(flags) == _norm_rows([(p, i, s, f) for p, i, s, *_, f in want])
    funds = [tuple(r) for r in loads.load_fund_list(spark, d).collect()]
    assert _norm_rows(funds) == _norm_rows([w[:7] for w in want if w[7] and w[2] not in (None, "")])


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_decoders(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = [tuple(r) for r in loads.load_fund_prices(spark, d).collect()]
    assert _norm_rows(got) == _norm_rows(ref.history(d, "shares"))
    got = [tuple(r) for r in loads.load_index_prices(spark, d).collect()]
    assert _norm_rows(got) == _norm_rows(ref.history(d, "index", "RXIDX"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_macro_decoder(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = [tuple(r) for r in loads.load_macro_xml(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(ref.macro(d), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_paged_history_replay(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = [tuple(r) for r in loads.source_paged_history(spark, d).collect()]
    assert sorted(got) == sorted(ref.paged(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_quarantine(spark, request, folder, tmp_path):
    d = request.getfixturevalue(folder)
    got = [(r.source, r.payload_id, r.reason) for r in loads.payload_quarantine(spark, d, str(tmp_path)).collect()]
    assert sorted(got) == sorted(ref.quarantine(d))


def test_fund_price_sync_loads_only_complete_fetches(spark, small_dir):
    rows = loads.fund_price_sync(spark, small_dir)
    outcomes = {(r.requested_secid.strip().upper(), r.from_date): r.complete
                for r in loads.source_paged_history(spark, small_dir).collect() if r.market == "shares"}
    got = rows.groupBy(F.upper(F.trim("secid")).alias("t")).count().collect()
    assert got, "some ticker should load"
    for r in got:
        assert any(ok for (t, _), ok in outcomes.items() if t == r.t), r
    assert rows.select("ingested_at").distinct().count() == 1
    assert rows.select("ingest_seq").distinct().count() == rows.count()


def test_registry_refresh_takes_newest_usable_day(spark, small_dir):
    snap = loads.registry_refresh(spark, small_dir)
    assert snap.select("ingested_at").distinct().count() == 1
    listing = ref.table(small_dir, "listing_payloads")
    usable = [p for p, _, s, *_, f in ref.listing(small_dir) if f and s]
    newest_day = max(listing[listing.payload_id.isin(usable)].fetched_at.dt.date)
    days = {r[0] for r in snap.select(F.to_date("ingested_at")).distinct().collect()}
    assert days == {newest_day}


def test_daily_refresh_rerun_is_stable(spark, small_dir, tmp_path):
    root = str(tmp_path / "wh")
    first = loads.run_daily_refresh(spark, small_dir, root)
    fact1 = sorted(map(tuple, Warehouse(spark, small_dir, root).snapshot("fct_fund_monthly_performance").collect()))
    second = loads.run_daily_refresh(spark, small_dir, root)
    fact2 = sorted(map(tuple, Warehouse(spark, small_dir, root).snapshot("fct_fund_monthly_performance").collect()))
    assert first["fund_rows"] > 0 and first["index_rows"] > 0 and first["macro_rows"] > 0
    assert fact1 == fact2
    base = {r.fund_ticker for r in mart.fund_monthly_performance(spark, small_dir).select("fund_ticker").distinct().collect()}
    assert base <= {r[0] for r in fact2}


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_raw(spark, request, folder):
    from tests.compare import assert_same

    d = request.getfixturevalue(folder)
    assert_same(loads.scan_raw(spark, d), d, loads.SCAN_RAW_SQL)


def test_sinks(spark, small_dir, tmp_path):
    from tests.compare import assert_same

    out = {r.table_name: r for r in loads.sink_append_raw(spark, small_dir, str(tmp_path / "a")).collect()}
    base = {n: ref.table(small_dir, n).shape[0] for n in ("raw_index_prices", "raw_macro", "raw_fund_prices")}
    assert out["raw_fund_prices"].rows_written == 0
    assert out["raw_fund_prices"].rows_stored == base["raw_fund_prices"]
    for n in ("raw_index_prices", "raw_macro"):
        assert out[n].rows_written > 0 and out[n].rows_stored == base[n] + out[n].rows_written
    assert not (tmp_path / "a" / "raw" / "raw_fund_prices").exists() or not any(
        (tmp_path / "a" / "raw" / "raw_fund_prices").iterdir())
    snap = loads.sink_replace_snapshot(spark, small_dir, str(tmp_path / "r"))
    assert sorted(map(tuple, snap.collect()), key=repr) == sorted(
        map(tuple, loads.registry_refresh(spark, small_dir).collect()), key=repr)
    assert_same(loads.sink_materialize_mart(spark, small_dir, str(tmp_path / "m")), small_dir,
                mart.FUND_MONTHLY_PERFORMANCE_SQL)


def test_daily_refresh_stops_at_failing_step_and_keeps_committed_ones(spark, small_dir, tmp_path):
    import shutil
    from pathlib import Path

    import pyarrow as pa
    import pyarrow.parquet as pq

    from fundlens.sources.warehouse import Warehouse

    tables = tmp_path / "tables"
    tables.mkdir()
    for path in Path(small_dir).glob("*.parquet"):
        shutil.copyfile(path, tables / path.name)  # without the mode, which may be read-only
    macro = pq.read_table(tables / "raw_macro.parquet")
    # a made-up unparsable rate, planted so the fact build fails after the loads
    bad = macro.slice(0, 1).set_column(macro.schema.get_field_index("key_rate"), "key_rate",
                                        pa.array(["not a rate"]))
    (tables / "raw_macro.parquet").unlink()
    pq.write_table(pa.concat_tables([macro, bad]), tables / "raw_macro.parquet")
    root = str(tmp_path / "wh")
    with pytest.raises(Exception):
        loads.run_daily_refresh(spark, str(tables), root)
    wh = Warehouse(spark, str(tables), root)
    assert wh._versions("raw_fund_info"), "the registry refresh committed before the failure"
    assert wh._batches("raw_fund_prices") and wh._batches("raw_macro"), "appends committed before the failure"
    assert not wh._versions("fct_fund_monthly_performance"), "no fact table after a failed build"
    assert not wh._versions("quality_report")
