"""Collapsing re-delivered copies.

Consumer restarts re-deliver runs of messages as exact copies, so a message
is identified by its topic coordinates alone. ``dropDuplicates`` runs as a
partial aggregate before its shuffle, so even a message copied millions of
times sends at most one copy per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.config import MESSAGE_KEY


def distinct_messages(df: DataFrame, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """One row per message; any copy may stand for the others since copies are equal."""
    return df.dropDuplicates(list(key))


def with_copy_count(df: DataFrame, key: Sequence[str] = MESSAGE_KEY, out: str = "copies") -> DataFrame:
    """One row per message with the number of times it was delivered."""
    others = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).cast("int").alias(out))
