"""Fund search: substring match of user terms against registry tickers and names.

A substring match cannot be an equi-join, and pairing every term with every
fund does not scale. Both sides are keyed by short character n-grams instead:

* a fund is indexed under every distinct 1-, 2- and 3-character substring of
  its ticker and upper-cased name;
* a term of one to three characters *is* an n-gram, and a fund contains it
  exactly when it is indexed under it. The first eight funds per n-gram are
  precomputed with a group-limited window (applied before the shuffle too),
  so a common letter never fans out;
* a longer term joins on its rarest trigram (every match contains it) and the
  candidates are then checked with ``contains``.

Both paths are exact: no candidate is capped before the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.text import strip_ws

LIMIT = 8


def _ngrams(col: str, n: int):
    return F.expr(
        f"filter(transform(sequence(1, greatest(length({col}) - {n - 1}, 1)), i -> substring({col}, i, {n})), "
        f"g -> length(g) = {n})"
    )


def fund_index(catalog: DataFrame) -> DataFrame:
    """(gram, fund_ticker, fund_name, uname) for every distinct 1-3 char gram of a fund."""
    base = catalog.select("fund_ticker", "fund_name", F.upper("fund_name").alias("uname"))
    grams = F.array_distinct(
        F.flatten(F.array(*[
            F.coalesce(_ngrams(src, n), F.array().cast("array<string>"))
            for src in ("fund_ticker", "uname") for n in (1, 2, 3)
        ]))
    )
    return base.select("fund_ticker", "fund_name", "uname", F.explode(grams).alias("gram"))


def fund_search(terms: DataFrame, catalog: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Up to ``limit`` registry funds per term, in ticker order, whose ticker or name contains it.

    ``catalog`` has fund_ticker and fund_name. The term is stripped of outer
    white space and upper-cased; blank terms give nothing.
    """
    asked = terms.select("term_id", F.upper(strip_ws("term")).alias("q")).where(F.length("q") > 0)
    q = asked.select("q").distinct()  # each term is resolved once, however often it is asked
    index = fund_index(catalog)

    by_ticker = Window.partitionBy("gram").orderBy("fund_ticker")
    first_per_gram = (
        index.withColumn("position", F.row_number().over(by_ticker))
        .where(F.col("position") <= limit)
        .select("gram", "position", "fund_ticker", "fund_name")
    )
    short = q.where(F.length("q") <= 3).join(first_per_gram, F.col("q") == F.col("gram"), "inner").select(
        "q", "position", "fund_ticker", "fund_name"
    )

    long_terms = q.where(F.length("q") > 3)
    tri = long_terms.select("q", F.explode(F.array_distinct(_ngrams("q", 3))).alias("gram"))
    freq = index.where(F.length("gram") == 3).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        tri.join(freq, "gram", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .groupBy("q")
        .agg(F.min(F.struct("n", "gram")).alias("_r"))
        .select("q", F.col("_r.gram").alias("gram"))
    )
    candidates = rarest.join(index.where(F.length("gram") == 3), "gram", "inner").where(
        F.col("fund_ticker").contains(F.col("q")) | F.col("uname").contains(F.col("q"))
    )
    by_term = Window.partitionBy("q").orderBy("fund_ticker")
    long_hits = (
        candidates.select("q", "fund_ticker", "fund_name")
        .withColumn("position", F.row_number().over(by_term))
        .where(F.col("position") <= limit)
        .select("q", "position", "fund_ticker", "fund_name")
    )
    return asked.join(short.unionByName(long_hits), "q").select(
        "term_id", F.col("position").cast("int").alias("position"), "fund_ticker", "fund_name"
    )
