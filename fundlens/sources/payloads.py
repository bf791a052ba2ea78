"""Decoding of the raw source payloads: JSON block lists and SOAP/XML responses.

Payloads are stored as text, one response per row, and decoded on the executors:
JSON with Spark's own VARIANT functions, the few and small XML responses with an
XML parser in a Pandas UDF. A payload that does not parse yields no records
instead of failing the job; ``payload_problems`` names them.

JSON responses are a list of named blocks, ``[{meta}, {"history": [records]}]``,
or a bare object ``{"history": [records]}``. Records become string-valued maps
with lower-cased keys, so both ``SECID`` and ``secid`` spellings decode alike;
numbers keep their JSON spelling.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fund keywords: a security is a fund when its lower-cased full or short name
# contains any of these (substring match, Cyrillic included).
FUND_KEYWORDS = ("etf", "бпиф", "ипиф", "зпиф", "фонд", "пай")

HISTORY_FIELDS = ("tradedate", "open", "high", "low", "close", "volume", "value")
LISTING_FIELDS = ("secid", "secname", "shortname", "isin", "listlevel")
MACRO_FIELDS = (("key_rate", "KeyRate"), ("inflation_yoy", "infVal"), ("target_inflation", "AimVal"))


#: Whether Spark takes JSON objects that repeat a key, keeping the last value.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def with_parsed_body(payloads: DataFrame) -> DataFrame:
    """Adds ``parsed``: the JSON body as VARIANT, NULL if it is not JSON; the last of repeated keys counts.

    Spark's parser ignores what follows the first value, so the body is read as
    the only item of a list. It looks at the setting for repeated keys when the
    column is added, so the session gets its own value back at once.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    items = F.try_variant_get(listed, "$", "array<variant>")
    conf = payloads.sparkSession.conf
    before = conf.get(REPEATED_KEYS)
    conf.set(REPEATED_KEYS, "true")
    try:
        return payloads.withColumn("parsed", F.when(F.size(items) == 1, F.get(items, F.lit(0))))
    finally:
        conf.set(REPEATED_KEYS, before)


def json_block(parsed: Column, block: str, values: str = "string") -> Column:
    """The named block of a parsed JSON payload as an array of maps, or NULL.

    For a list payload the block is the value under ``block`` in the first
    element that has that key (other elements, objects or not, are skipped);
    for an object payload it is the object's own member. A key holding JSON null
    gives no block. The block name is matched exactly; malformed JSON gives NULL.
    Values become text unless ``values`` names another type: strings as they are,
    numbers in their JSON spelling, JSON null as NULL.
    """
    items = F.coalesce(F.try_variant_get(parsed, "$", "array<variant>"), F.array(parsed))
    path = f"$['{block}']"
    carrying = F.filter(items, lambda e: F.try_variant_get(e, path, "variant").isNotNull())
    first = F.try_element_at(carrying, F.lit(1))
    return F.try_variant_get(first, path, f"array<map<string,{values}>>")


def decode_json_block(payloads: DataFrame, block: str, keep=("payload_id",)) -> DataFrame:
    """One row per record of the block: ``keep`` columns, pos (0-based) and a lower-cased map."""
    exploded = with_parsed_body(payloads).select(
        *keep, F.posexplode(json_block(F.col("parsed"), block)).alias("pos", "_rec"))
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        _lower_keys("_rec").alias("record"),
    )


def _lower_keys(record: str) -> Column:
    """The record with lower-case keys; of keys that differ only in case, the last one counts."""
    keys = F.transform(F.map_keys(record), F.lower)
    last = F.filter(F.map_entries(record), lambda e, i: ~F.array_contains(
        F.slice(keys, i + 2, F.size(keys)), F.lower(e["key"])))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))


def field(record: str, name: str) -> Column:
    """A record field as text, NULL when null or absent."""
    return F.try_element_at(F.col(record), F.lit(name))


def field_profile(source: str, payloads: DataFrame, block: str, day: Column) -> DataFrame:
    """Per day and field, in how many records of the block it is a text, a number, null, another value or absent.

    Every field that occurs on any day has a row for every day with records. Each body
    is parsed once: a record counts under its fields and once more under no field.
    """
    record = F.explode(json_block(F.col("parsed"), block, "variant"))
    kind = F.schema_of_variant("value")
    number = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")
    fields = (with_parsed_body(payloads).select(day.alias("fetch_date"), record.alias("record")).where(F.col("record").isNotNull())
              .select("fetch_date", _lower_keys("record").alias("record"))
              .select("fetch_date", F.explode(F.concat(
                  F.map_entries("record"), F.array(F.struct(F.lit(None).cast("string").alias("key"), F.parse_json(F.lit("0")).alias("value"))))).alias("f"))
              .select("fetch_date", F.col("f.key").alias("field"), F.col("f.value").alias("value")))
    counts = fields.groupBy("fetch_date", "field").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(kind == "STRING").alias("texts"), F.count_if(number).alias("numbers"),
        F.count_if(F.col("value").isNull() | (kind == "VOID")).alias("nulls"))
    days = counts.where("field is null").select(F.lit(source).alias("source"), "fetch_date", F.col("n").alias("records"))
    names = counts.where("field is not null").select(F.lit(source).alias("source"), "field").distinct()
    found = {c: F.coalesce(c, F.lit(0)) for c in ("n", "texts", "numbers", "nulls")}
    return days.join(names, "source").join(counts, ["fetch_date", "field"], "left").select(
        "source", "fetch_date", "field", "records", *[found[c].alias(c) for c in ("texts", "numbers", "nulls")],
        (found["n"] - found["texts"] - found["numbers"] - found["nulls"]).alias("others"), (F.col("records") - found["n"]).alias("absent"))


def is_fund(secname: Column, shortname: Column, keywords=FUND_KEYWORDS) -> Column:
    """True when the lower-cased full or short name contains a fund keyword."""
    hits = [F.lower(c).contains(k) for c in (secname, shortname) for k in keywords]
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    return F.coalesce(cond, F.lit(False))


def listing_records(listing_payloads: DataFrame, keep=("payload_id",)) -> DataFrame:
    """Every record of every decodable listing payload, with its fund flag."""
    recs = decode_json_block(listing_payloads, "securities", keep)
    cols = {f: field("record", f) for f in LISTING_FIELDS}
    return recs.select(
        *keep, "pos", *[c.alias(n) for n, c in cols.items()],
        is_fund(cols["secname"], cols["shortname"]).alias("is_fund"),
    )


def filter_funds_by_keyword(listing_payloads: DataFrame) -> DataFrame:
    """payload_id, pos, secid and the fund flag of every listed security."""
    return listing_records(listing_payloads).select("payload_id", "pos", "secid", "is_fund")


def load_fund_list(listing_payloads: DataFrame, keep=("payload_id",)) -> DataFrame:
    """Registry records: funds with a non-empty ticker, text as received, repeats kept."""
    recs = listing_records(listing_payloads, keep)
    funds = recs.where(F.col("is_fund") & F.col("secid").isNotNull() & (F.col("secid") != F.lit("")))
    return funds.select(*keep, "pos", *LISTING_FIELDS)


def history_records(history_payloads: DataFrame, market: str, keep=("payload_id",)) -> DataFrame:
    """Decoded history records of one market with a non-empty trade date."""
    pages = history_payloads.where(F.col("market") == F.lit(market))
    cols = ["requested_secid", *[c for c in keep if c != "requested_secid"]]
    recs = decode_json_block(pages, "history", cols)
    out = recs.select(
        *cols, "pos", field("record", "secid").alias("_secid"),
        *[field("record", f).alias(f) for f in HISTORY_FIELDS],
    )
    return out.where(F.col("tradedate").isNotNull() & (F.col("tradedate") != F.lit("")))


#: Bits of a load position that hold a record's place in its page; a page has fewer records than that.
_PLACE_BITS = 24


def load_position() -> Column:
    """``ingest_seq`` of a decoded record, increasing with (payload_id, pos)."""
    return F.shiftleft("payload_id", _PLACE_BITS) + F.col("pos")


def page_and_place() -> list[Column]:
    """payload_id and pos of a raw row, taken back from its ``ingest_seq``."""
    return [F.shiftright("ingest_seq", _PLACE_BITS).alias("payload_id"),
            F.col("ingest_seq").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int").alias("pos")]


def load_fund_prices(history_payloads: DataFrame, keep=("payload_id",)) -> DataFrame:
    """Raw text price rows from fund pages; a record without a ticker takes the requested one."""
    recs = history_records(history_payloads, "shares", keep)
    secid = F.coalesce(F.nullif(F.col("_secid"), F.lit("")), F.col("requested_secid"))
    return recs.select(*keep, "pos", secid.alias("secid"), *HISTORY_FIELDS)


def load_index_prices(history_payloads: DataFrame, ticker: str, keep=("payload_id",)) -> DataFrame:
    """Raw text index rows from index pages, all under the given benchmark ticker."""
    recs = history_records(history_payloads, "index", keep)
    return recs.select(*keep, "pos", F.lit(ticker).alias("secid"), *HISTORY_FIELDS)


# --- XML ---------------------------------------------------------------------

_RI = T.StructType([T.StructField(name, T.StringType()) for name in ("DTS", *[tag for _, tag in MACRO_FIELDS])])


def _named(element: ET.Element, name: str) -> bool:
    """Whether the element has this name in any namespace."""
    return element.tag.rpartition("}")[2] == name


def _ri_fields(record: ET.Element) -> dict[str, str | None]:
    """Texts of a record's fields, outer white space stripped; None when absent or empty."""
    found = {}
    for name in _RI.names:
        text = next((child.text for child in record if _named(child, name)), None)
        found[name] = text.strip() if text else None
    return found


@F.pandas_udf(T.StructType().add("parsed", T.BooleanType()).add("records", T.ArrayType(_RI)))
def macro_response(bodies: pd.Series) -> pd.DataFrame:
    """Whether each body is XML, and the RI records of its InflationXMLResult (NULL without one)."""
    rows = []
    for body in bodies:
        try:
            root = ET.fromstring(body or "")
        except (ET.ParseError, ValueError):
            rows.append((False, None))
            continue
        result = next((e for e in root.iter() if _named(e, "InflationXMLResult")), None)
        rows.append((True, None if result is None else [_ri_fields(e) for e in result.iter() if _named(e, "RI")]))
    return pd.DataFrame(rows, columns=["parsed", "records"])


def macro_records(macro_payloads: DataFrame, keep=("payload_id",)) -> DataFrame:
    """One text row per RI record of each well-formed response with an InflationXMLResult.

    pos is the record's 0-based index among the response's RI elements;
    records without a DTS text are skipped; 'MM.YYYY' becomes 'YYYY-MM-01'.
    """
    rows = (macro_payloads.select(*keep, macro_response("body").alias("_response"))
            .select(*keep, F.posexplode("_response.records").alias("pos", "_ri")))
    dts = F.col("_ri.DTS")
    period = F.when(
        dts.rlike(r"^\d{2}\.\d{4}$"),
        F.concat(F.substring(dts, 4, 4), F.lit("-"), F.substring(dts, 1, 2), F.lit("-01")),
    ).otherwise(dts)
    return rows.where(dts.isNotNull()).select(
        *keep, F.col("pos").cast("int").alias("pos"), period.alias("period"),
        *[F.col(f"_ri.{tag}").alias(name) for name, tag in MACRO_FIELDS],
    )


def payload_problems(source: str, payloads: DataFrame, kind: str, block: str | None = None) -> DataFrame:
    """Payloads that cannot yield records: (source, payload_id, fetched_at, reason).

    JSON: 'unparsable' when the body is not valid JSON, 'no_block' when it has
    no such block. XML: 'unparsable' when not well-formed, 'no_block' without an
    InflationXMLResult element. An empty block is not a problem.
    """
    if kind == "json":
        payloads = with_parsed_body(payloads)
        bad = F.col("parsed").isNull()
        missing = json_block(F.col("parsed"), block).isNull()
    else:
        payloads = payloads.withColumn("_response", macro_response("body"))
        bad = ~F.col("_response.parsed")
        missing = F.col("_response.records").isNull()
    reason = F.when(bad, F.lit("unparsable")).when(missing, F.lit("no_block"))
    return payloads.select(
        F.lit(source).alias("source"), "payload_id", "fetched_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
