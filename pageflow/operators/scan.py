"""Order-dependent operators that stay parallel and skew-safe.

Running maxima, running sums, ranks and "previous row" lookups over a total
order are what the lateness rules, alert runs and gap reports need. A plain
``Window.orderBy`` over the whole input runs in one task, and a window
partitioned by a hot key puts that key in one task. Both break at scale.

These operators instead cut the input into contiguous *slices* of the order
with ``repartitionByRange`` (Spark samples the keys, so even a key that holds
a third of the rows is spread over many slices). Each slice is scanned
locally, one summary row per slice and group is combined into a prefix, and
that small table is joined back. Only the per-slice summaries, whose number
is bounded by the slice count plus the group count, are ever combined across
slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.session import checkpoint_root, slice_count

_SLICE = "_slice"
_GROUP = "_group"

_COMBINE = {
    "max": (F.max, lambda a, b: F.greatest(a, b)),
    "min": (F.min, lambda a, b: F.least(a, b)),
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sliced(df: DataFrame, keys: Sequence, slices: int | None) -> DataFrame:
    """Cuts ``df`` into contiguous ranges of ``keys`` and numbers them.

    The range boundaries come from a sample, and a second evaluation could
    sample differently; the sliced rows are therefore checkpointed to the
    shared checkpoint folder, so every later branch sees one slicing. This
    also cuts the lineage, so a lost executor never re-slices.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = slices or slice_count(spark)
    ranged = df.repartitionByRange(n, *[_col(k) for k in keys]).withColumn(_SLICE, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def _grouped(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Packs the group columns into one struct key. Struct equality treats
    null fields as equal, so groups with null keys still join and window."""
    if not group_cols:
        return df, []
    return df.withColumn(_GROUP, F.struct(*[F.col(c) for c in group_cols])), [_GROUP]


def _join_prefix(local: DataFrame, prefix: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    keys = [_SLICE, *group_keys]
    if not group_keys:
        # One row per slice: the table is as small as the slice count.
        return local.join(F.broadcast(prefix), keys, "left")
    # The local side is already hash-partitioned on (slice, group) by its
    # window, so only the summary side moves.
    return local.join(prefix, keys, "left")


def prefix_scan(
    df: DataFrame,
    order_cols: Sequence,
    values: Mapping[str, tuple[str, Column | str]],
    group_cols: Sequence[str] = (),
    inclusive: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Adds running aggregates over ``order_cols`` within each group.

    ``values`` maps an output column to ``(how, column)`` with ``how`` one of
    ``max``, ``min`` or ``sum``. With ``inclusive=False`` a row sees only rows
    strictly before it; nulls are ignored, and a running max/min with nothing
    before it is null. ``order_cols`` must be a total order within a group.
    """
    order = [_col(c) for c in order_cols]
    df, gk = _grouped(df, group_cols)
    ranged = _sliced(df, [*gk, *order], slices)
    group_cols = gk
    end = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(_SLICE, *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = ranged
    totals = []
    for out, (how, column) in values.items():
        agg, _ = _COMBINE[how]
        local = local.withColumn(f"_l_{out}", agg(_col(column)).over(w_local))
        totals.append(agg(_col(column)).alias(f"_t_{out}"))
    summary = ranged.groupBy(_SLICE, *group_cols).agg(*totals)
    w_prior = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        _SLICE,
        *group_cols,
        *[_COMBINE[how][0](F.col(f"_t_{out}")).over(w_prior).alias(f"_p_{out}") for out, (how, _) in values.items()],
    )
    joined = _join_prefix(local, prefix, group_cols)
    for out, (how, _) in values.items():
        joined = joined.withColumn(out, _COMBINE[how][1](F.col(f"_l_{out}"), F.col(f"_p_{out}")))
    drop = [_SLICE, *gk] + [f"_l_{o}" for o in values] + [f"_p_{o}" for o in values]
    return joined.drop(*drop)


def rank_in_order(df: DataFrame, order_cols: Sequence, group_cols: Sequence[str] = (), out: str = "rank", slices: int | None = None) -> DataFrame:
    """1-based row number within each group, in the given order."""
    ranked = prefix_scan(df.withColumn("_one", F.lit(1)), order_cols, {out: ("sum", "_one")}, group_cols, inclusive=True, slices=slices)
    return ranked.withColumn(out, F.col(out).cast("long")).drop("_one")


def _neighbour(df, order_cols, value_cols, group_cols, prefix, slices, descending):
    cols = [F.col(c) for c in order_cols]
    order = [c.desc() for c in cols] if descending else cols
    df, group_cols = _grouped(df, group_cols)
    ranged = _sliced(df, [*group_cols, *order], slices)
    w = Window.partitionBy(_SLICE, *group_cols).orderBy(*order)
    local = ranged.withColumn("_rn", F.row_number().over(w))
    for c in value_cols:
        local = local.withColumn(f"_lag_{c}", F.lag(F.col(c)).over(w))
    # The last row of every (slice, group) in scan order, then the one of the
    # nearest earlier slice holding the group.
    pick = F.min_by if descending else F.max_by
    lasts = ranged.groupBy(_SLICE, *group_cols).agg(
        pick(F.struct(*[F.col(c) for c in value_cols]), F.struct(*cols)).alias("_last")
    )
    w_prior = Window.partitionBy(*group_cols).orderBy(_SLICE)
    prior = lasts.select(_SLICE, *group_cols, F.lag("_last").over(w_prior).alias("_prior"))
    joined = _join_prefix(local, prior, group_cols)
    for c in value_cols:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_rn") == 1, F.col("_prior").getField(c)).otherwise(F.col(f"_lag_{c}")),
        )
    return joined.drop(_SLICE, *group_cols, "_rn", "_prior", *[f"_lag_{c}" for c in value_cols])


def previous_in_order(
    df: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    prefix: str = "prev_",
    slices: int | None = None,
) -> DataFrame:
    """Adds ``prev_<c>`` for each value column: its value on the row just
    before, within the group, or null on the group's first row."""
    return _neighbour(df, order_cols, value_cols, group_cols, prefix, slices, descending=False)


def next_in_order(
    df: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    prefix: str = "next_",
    slices: int | None = None,
) -> DataFrame:
    """Adds ``next_<c>``: the value on the row just after, within the group."""
    return _neighbour(df, order_cols, value_cols, group_cols, prefix, slices, descending=True)
