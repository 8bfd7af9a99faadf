"""Gap-free numbering and global ranking without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves the whole table to one task.
Instead rows are range-partitioned by the sort key and sorted within each
partition; ``monotonically_increasing_id`` then encodes (partition index, row
position) for every row. A tiny table of per-partition row counts (one row per
partition, so its size is bounded by the partition count) gives each partition
its offset. The range boundaries are sampled, so the partitioned rows are
checkpointed to the shared checkpoint folder before they are counted: every later
read sees the same split, also after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.sources.tables import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _positioned(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    mid = F.monotonically_increasing_id()
    positioned = ranged.sortWithinPartitions(*keys).select(
        "*",
        F.shiftright(mid, _ROW_BITS).alias("_part"),
        (mid.bitwiseAND(F.lit(_ROW_MASK))).alias("_pos"),
    )
    return cut_lineage(positioned)


def _partition_offsets(positioned: DataFrame) -> DataFrame:
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )


def dense_number(
    df: DataFrame,
    order_by: str,
    id_col: str,
    start_after: int | Column = 0,
    step: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start_after + step * n`` where n = 1, 2, ... follows ascending
    ``order_by`` (whose values must be unique and not null).

    ``start_after`` may be a literal or a scalar Column (for example the highest id
    already issued, as a scalar subquery). The result does not depend on how the
    input is split or stored.
    """
    key = F.col(order_by).asc()
    positioned = _positioned(df, [key], partitions)
    offsets = _partition_offsets(positioned)
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    n = F.col("_offset") + F.col("_pos") + F.lit(1)
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (start + F.lit(step) * n).cast("long"))
        .drop("_part", "_pos", "_offset")
    )


def total_before(
    df: DataFrame,
    order_by: str,
    value: str,
    total_col: str,
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``total_col``: the sum of ``value`` over the rows that sort strictly before, 0 for
    the first. Values of ``order_by`` must be unique. Ascending order puts a null first,
    descending order puts it last."""
    col = F.col(order_by)
    key = col.desc_nulls_last() if descending else col.asc_nulls_first()
    positioned = _positioned(df, [key], partitions)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        positioned.groupBy("_part")
        .agg(F.sum(value).alias("_sum"))
        .select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    return (
        positioned.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(F.broadcast(offsets), "_part")
        .withColumn(total_col, F.col("_offset") + F.col("_local"))
        .drop("_part", "_pos", "_offset", "_local")
    )


def global_rank(
    df: DataFrame,
    order_by: str,
    rank_col: str,
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows whose ``order_by`` sorts strictly
    before; equal values share a rank and the next rank skips. Ascending order
    puts nulls first, descending order puts them last.

    Only the distinct values are ranked, by their counts, and then joined back, so rows
    with equal values need not meet in one task.
    """
    counts = df.groupBy(F.col(order_by).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    before = total_before(counts, "_value", "_rows", "_before", descending, partitions)
    return (
        df.join(before, F.col(order_by).eqNullSafe(F.col("_value")))
        .withColumn(rank_col, (F.col("_before") + 1).cast("int"))
        .drop("_value", "_rows", "_before")
    )
