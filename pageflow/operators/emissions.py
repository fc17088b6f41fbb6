"""Emission lines of windowed counts.

A window's lines are its first emission (the on-time count) and one
correction per late row carrying the running total. The totals depend only
on the window's counts, so the lines are generated from one aggregated row
per window rather than by ranking rows. A window with very many late rows
is cut into chunks that are spread over tasks before they are expanded, so
no single task writes all of its lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Corrections generated by one task at most, per window.
CHUNK = 100_000


def expand_corrections(windows: DataFrame, keys: Sequence[str], start_col: str, n_col: str, chunk: int = CHUNK) -> DataFrame:
    """One row per correction ``k = 1..n`` of each window, with ``count = start + k``.

    ``windows`` has one row per window; ``start`` is the total before the
    first correction and ``n`` the number of corrections.
    """
    some = windows.where(F.col(n_col) > 0)
    chunked = some.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(n_col) - 1) / F.lit(chunk)).cast("long"))))
    spread = chunked.repartition(*keys, "_chunk")
    lo = F.col("_chunk") * F.lit(chunk) + F.lit(1)
    hi = F.least(F.col(n_col).cast("long"), (F.col("_chunk") + F.lit(1)) * F.lit(chunk))
    expanded = spread.withColumn("k", F.explode(F.sequence(lo, hi)))
    return expanded.withColumn("count", (F.col(start_col) + F.col("k")).cast("long")).drop("_chunk")
