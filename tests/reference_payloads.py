"""Plain-Python decoders of the payload tables, used as brute-force references.

They read the parquet tables with pandas and decode each body with the
standard library, one row at a time, which is slow but easy to trust.
"""

from __future__ import annotations

import decimal
import json
import os
import xml.etree.ElementTree as ET

import pandas as pd

KEYWORDS = ("etf", "бпиф", "ипиф", "зпиф", "фонд", "пай")


def table(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def by_value(s):
    """Normalise number-like text so '1.0E7' and '10000000' compare equal."""
    if s is None:
        return None
    try:
        d = decimal.Decimal(s)
        if d.is_finite():
            return ("num", d.normalize())
    except decimal.InvalidOperation:
        pass
    return ("str", s)


def block(body: str, name: str):
    try:
        data = json.loads(body)
    except (ValueError, TypeError):
        return None, False
    if isinstance(data, dict):
        return data.get(name), True
    if isinstance(data, list):
        for item in data:
            if isinstance(item, dict) and name in item:
                return item[name], True
    return None, True


def records(body: str, name: str):
    blk, _ = block(body, name)
    if not isinstance(blk, list):
        return []
    return [None if r is None else {k.lower(): as_text(v) for k, v in r.items()} for r in blk]


def decode(tables_dir: str, tbl: str, name: str):
    out = []
    for row in table(tables_dir, tbl).itertuples(index=False):
        for pos, rec in enumerate(records(row.body, name)):
            out.append((row.payload_id, pos, rec))
    return out


def listing(tables_dir: str):
    """(payload_id, pos, secid, secname, shortname, isin, listlevel, is_fund)."""
    out = []
    for pid, pos, rec in decode(tables_dir, "listing_payloads", "securities"):
        rec = rec or {}
        names = [rec.get("secname"), rec.get("shortname")]
        fund = any(n is not None and k in n.lower() for n in names for k in KEYWORDS)
        out.append((pid, pos, rec.get("secid"), rec.get("secname"), rec.get("shortname"), rec.get("isin"),
                    rec.get("listlevel"), fund))
    return out


FIELDS = ("tradedate", "open", "high", "low", "close", "volume", "value")


def history(tables_dir: str, market: str, ticker: str | None = None):
    pages = table(tables_dir, "history_payloads")
    out = []
    for row in pages[pages.market == market].itertuples(index=False):
        for pos, rec in enumerate(records(row.body, "history")):
            rec = rec or {}
            if rec.get("tradedate") in (None, ""):
                continue
            secid = ticker if ticker is not None else (rec.get("secid") or row.requested_secid)
            out.append((row.payload_id, pos, secid, *[rec.get(f) for f in FIELDS]))
    return out


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def macro(tables_dir: str):
    out = []
    for row in table(tables_dir, "macro_payloads").itertuples(index=False):
        try:
            root = ET.fromstring(row.body.encode("utf-8"))
        except ET.ParseError:
            continue
        result = next((e for e in root.iter() if _local(e.tag) == "InflationXMLResult"), None)
        if result is None:
            continue
        ris = [e for e in result.iter() if _local(e.tag) == "RI"]
        for pos, ri in enumerate(ris):
            kids = {_local(c.tag): c for c in ri}

            def text(tag):
                c = kids.get(tag)
                if c is None or not c.text:
                    return None
                return c.text.strip()

            dts = text("DTS")
            if dts is None:
                continue
            period = f"{dts[3:7]}-{dts[0:2]}-01" if len(dts) == 7 and dts[2] == "." else dts
            out.append((row.payload_id, pos, period, text("KeyRate"), text("infVal"), text("AimVal")))
    return out


def paged(tables_dir: str):
    """(requested_secid, market, from_date, till_date, pages_read, records, complete) per fetch."""
    pages = table(tables_dir, "history_payloads")
    out = []
    for key, grp in pages.groupby(["requested_secid", "market", "from_date", "till_date"]):
        latest = {}
        for row in grp.sort_values(["fetched_at", "payload_id"]).itertuples(index=False):
            latest[row.page_start] = row
        start, read, total, complete = 0, 0, 0, False
        while True:
            row = latest.get(start)
            if row is None:
                break
            blk, ok = block(row.body, "history")
            if not ok:
                break
            n = len(blk) if isinstance(blk, list) else 0
            read += 1
            total += n
            if n < 100:
                complete = True
                break
            start += 100
        out.append((*key, read, total if complete else 0, complete))
    return out


def quarantine(tables_dir: str):
    out = []
    for tbl, name in (("listing_payloads", "securities"), ("history_payloads", "history")):
        for row in table(tables_dir, tbl).itertuples(index=False):
            blk, ok = block(row.body, name)
            if not ok:
                out.append((tbl, row.payload_id, "unparsable"))
            elif blk is None:
                out.append((tbl, row.payload_id, "no_block"))
    for row in table(tables_dir, "macro_payloads").itertuples(index=False):
        try:
            root = ET.fromstring(row.body.encode("utf-8"))
        except ET.ParseError:
            out.append(("macro_payloads", row.payload_id, "unparsable"))
            continue
        if not any(_local(e.tag) == "InflationXMLResult" for e in root.iter()):
            out.append(("macro_payloads", row.payload_id, "no_block"))
    return out
