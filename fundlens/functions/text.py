"""String expressions for tickers, names and user input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as Python's str.strip() sees it for ASCII input:
# space, tab, line feed, vertical tab, form feed, carriage return.
_OUTER_WS = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters only (tabs survive)."""
    return F.trim(_col(c))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space: spaces, tabs and line breaks."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def fund_ticker(c) -> Column:
    """Staged ticker: spaces trimmed, upper-cased. 'ABCD\\t' stays distinct from 'ABCD'."""
    return F.upper(trim_spaces(c))


def clean_ticker(c) -> Column:
    """Ticker typed by a user or listed in the registry: white space stripped, upper-cased."""
    return F.upper(strip_ws(c))


def ticker_list(c) -> Column:
    """Comma-separated ticker text to a distinct array of clean tickers, blanks dropped."""
    parts = F.transform(F.split(_col(c), ","), lambda p: clean_ticker(p))
    return F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))
