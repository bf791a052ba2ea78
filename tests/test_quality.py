import pytest

from fundlens.plans import quality
from tests.compare import assert_same

CASES = [
    ("check_not_null", quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    ("check_unique", quality.check_unique, quality.CHECK_UNIQUE_SQL),
    ("check_relationships", quality.check_relationships, quality.CHECK_RELATIONSHIPS_SQL),
    ("quality_report", quality.quality_report, quality.QUALITY_REPORT_SQL),
    ("registry_orphans", quality.registry_orphans, quality.REGISTRY_ORPHANS_SQL),
    ("superseded_rows_audit", quality.superseded_rows_audit, quality.SUPERSEDED_ROWS_AUDIT_SQL),
    ("price_corrections", quality.price_corrections, quality.PRICE_CORRECTIONS_SQL),
    ("macro_revisions", quality.macro_revisions, quality.MACRO_REVISIONS_SQL),
    ("price_cast_quarantine", quality.price_cast_quarantine, quality.PRICE_CAST_QUARANTINE_SQL),
    ("distinct_tickers", quality.distinct_tickers, quality.DISTINCT_TICKERS_SQL),
    ("ingest_checkpoints", quality.ingest_checkpoints, quality.INGEST_CHECKPOINTS_SQL),
    ("incremental_load_plan", quality.incremental_load_plan, quality.INCREMENTAL_LOAD_PLAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_duckdb_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)
