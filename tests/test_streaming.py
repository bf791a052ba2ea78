import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest

from fundlens.operators import staging
from fundlens.operators.merge import newest_context
from fundlens.plans import mart, quality
from fundlens.sources.tables import read_table
from fundlens.sources.warehouse import Warehouse
from fundlens.streaming import jobs
from tests import reference_payloads as ref
from tests.compare import assert_same

SPLIT = {"raw_fund_prices": 6, "raw_index_prices": 3, "raw_macro": 3, "history_payloads": 4}


def _split_copy(src: str, dst: str, first_part_only: bool):
    """Copy the tables, writing the streamed ones as several files in an order unrelated to load order."""
    os.makedirs(dst, exist_ok=True)
    for path in glob.glob(os.path.join(src, "*.parquet")):
        name = os.path.basename(path)[:-8]
        if name not in SPLIT:
            target = os.path.join(dst, os.path.basename(path))
            if not os.path.exists(target):
                shutil.copyfile(path, target)
            continue
        t = pq.read_table(path)
        n = SPLIT[name]
        order = list(range(t.num_rows))
        order.sort(key=lambda i: (i * 7919) % t.num_rows)
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        chunk = (t.num_rows + n - 1) // n
        parts = range(n) if not first_part_only else range(max(1, n // 2))
        for k in parts:
            idx = order[k * chunk:(k + 1) * chunk]
            out = os.path.join(folder, f"part-{n - k:03d}.parquet")
            if not os.path.exists(out):
                pq.write_table(t.take(idx), out)


@pytest.fixture(params=["small_dir", "odd_dir"])
def split_tables(request, tmp_path):
    src = request.getfixturevalue(request.param)
    return src, str(tmp_path / "tables")


def _run_twice(spark, job, src, dst, root):
    _split_copy(src, dst, first_part_only=True)
    job(spark, dst, root=root, files_per_batch=1)
    _split_copy(src, dst, first_part_only=False)
    return job(spark, dst, root=root, files_per_batch=2)


def test_stream_latest_prices(spark, split_tables, tmp_path):
    src, dst = split_tables
    out = _run_twice(spark, jobs.stream_latest_prices, src, dst, str(tmp_path / "run"))
    assert_same(out, src, mart.STAGE_FUND_PRICES_SQL)


def test_stream_checkpoints(spark, split_tables, tmp_path):
    src, dst = split_tables
    out = _run_twice(spark, jobs.stream_checkpoints, src, dst, str(tmp_path / "run"))
    assert_same(out, src, quality.INGEST_CHECKPOINTS_SQL)


def test_stream_monthly_fact(spark, split_tables, tmp_path):
    src, dst = split_tables
    out = _run_twice(spark, jobs.stream_monthly_fact, src, dst, str(tmp_path / "run"))
    assert_same(out, src, mart.FUND_MONTHLY_PERFORMANCE_SQL)


def test_stream_history_decode_writes_each_page_once(spark, split_tables, tmp_path):
    src, dst = split_tables
    out = _run_twice(spark, jobs.stream_history_decode, src, dst, str(tmp_path / "run"))
    got = sorted((r.payload_id, r.pos, r.market, ref.by_value(r.secid), *[ref.by_value(v) for v in r[4:]])
                 for r in out.collect())
    want = [(p, i, "shares", ref.by_value(s), *[ref.by_value(v) for v in rest])
            for p, i, s, *rest in ref.history(src, "shares")]
    want += [(p, i, "index", ref.by_value(s), *[ref.by_value(v) for v in rest])
             for p, i, s, *rest in ref.history(src, "index", "RXIDX")]
    assert got == sorted(want)
    stored = Warehouse(spark, dst, str(tmp_path / "run"))
    for table, market in (("raw_fund_prices", "shares"), ("raw_index_prices", "index")):
        before = read_table(spark, dst, table).count()
        assert stored.raw(table).count() == before + sum(row[2] == market for row in want)


def test_a_named_load_is_stored_once(spark, small_dir, tmp_path):
    warehouse = Warehouse(spark, small_dir, str(tmp_path / "run"))
    rows = read_table(spark, small_dir, "raw_index_prices").limit(5)
    for _ in range(2):
        assert warehouse.store("raw_index_prices", rows, "page-1").count() == 5
    assert warehouse.store("raw_index_prices", rows, "page-10").count() == 5
    assert warehouse.stored("raw_index_prices", "page-1").count() == 5
    assert warehouse.stored("raw_index_prices", "page").count() == 10
    assert warehouse.stored("raw_index_prices", "other").count() == 0


def test_superseded_index_and_macro_rows_are_forgotten(spark, odd_dir):
    for table, staged in (("raw_index_prices", staging.stage_index_prices), ("raw_macro", staging.stage_macro)):
        raw = read_table(spark, odd_dir, table)
        kept = newest_context(table, raw)
        assert kept.columns == raw.columns
        assert kept.count() == staged(raw).count() < raw.count()
        assert sorted(map(str, staged(kept).collect())) == sorted(map(str, staged(raw).collect()))
