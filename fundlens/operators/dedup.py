"""Newest-load-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_ORDER = ("ingested_at", "ingest_seq")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` tuple.

    Rows tied on the whole order are copies of one another, so any of them
    serves. The newest row is picked with ``max(struct(order..., rest...))``,
    an aggregate rather than a ranking window: Spark runs it partially on the
    map side, so the repeated reloads of one hot ticker collapse before the
    shuffle instead of piling up in one task. The output keeps the input's
    column order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_newest")
    picked = df.groupBy(*keys).agg(packed)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_newest.{c}").alias(c) for c in df.columns])
