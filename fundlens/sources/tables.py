"""Fixed schemas of the stored tables and their readers.

Nothing is inferred: every read gets an explicit schema, so a file with an
unexpected column type fails at scan time instead of changing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_L = T.LongType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


PRICE_COLUMNS = ("secid", "tradedate", "open", "high", "low", "close", "volume", "value")

RAW_FUND_INFO = _fields(
    ("secid", _S), ("secname", _S), ("shortname", _S), ("isin", _S), ("listlevel", _S),
    ("ingested_at", _TS), ("ingest_seq", _L),
)
RAW_PRICES = _fields(*[(c, _S) for c in PRICE_COLUMNS], ("ingested_at", _TS), ("ingest_seq", _L))
RAW_MACRO = _fields(
    ("period", _S), ("key_rate", _S), ("inflation_yoy", _S), ("target_inflation", _S),
    ("ingested_at", _TS), ("ingest_seq", _L),
)
LISTING_PAYLOADS = _fields(("payload_id", _L), ("fetched_at", _TS), ("body", _S))
HISTORY_PAYLOADS = _fields(
    ("payload_id", _L), ("requested_secid", _S), ("market", _S), ("from_date", _S),
    ("till_date", _S), ("page_start", T.IntegerType()), ("fetched_at", _TS), ("body", _S),
)
MACRO_PAYLOADS = _fields(
    ("payload_id", _L), ("fetched_at", _TS), ("date_from", _S), ("date_to", _S), ("body", _S),
)
SOURCE_REQUESTS = _fields(
    ("request_id", _L), ("source", _S), ("ticker", _S), ("from_date", _S), ("till_date", _S), ("requested_at", _TS),
)
SOURCE_ANSWERS = _fields(
    ("request_id", _L), ("page_start", T.IntegerType()), ("attempt", T.IntegerType()), ("status", T.IntegerType()), ("body", _S),
)
SCENARIOS = _fields(
    ("scenario_id", _L), ("ticker", _S), ("amount", T.DoubleType()),
    ("from_date", T.DateType()), ("to_date", T.DateType()),
)
CHART_REQUESTS = _fields(
    ("request_id", _L), ("tickers", _S), ("from_date", T.DateType()), ("to_date", T.DateType()),
)
SEARCH_TERMS = _fields(("term_id", _L), ("term", _S))

SCHEMAS: dict[str, T.StructType] = {
    "raw_fund_info": RAW_FUND_INFO,
    "raw_fund_prices": RAW_PRICES,
    "raw_index_prices": RAW_PRICES,
    "raw_macro": RAW_MACRO,
    "listing_payloads": LISTING_PAYLOADS,
    "history_payloads": HISTORY_PAYLOADS,
    "macro_payloads": MACRO_PAYLOADS,
    "source_requests": SOURCE_REQUESTS,
    "source_answers": SOURCE_ANSWERS,
    "scenarios": SCENARIOS,
    "chart_requests": CHART_REQUESTS,
    "search_terms": SEARCH_TERMS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables stored under one directory."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
