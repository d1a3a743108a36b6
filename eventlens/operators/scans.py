"""Ordered scans per group that stay parallel when one group is huge.

A window function partitioned by a key sends the whole group to one task; a login log
where one attacked account holds a large share of all rows, or a log with only six
partitions, would then run on a handful of tasks. These scans split every group into
blocks of a bounded number of rows by a unique ordering column (``seq``: at most
``block`` rows share a block because values are unique), aggregate each block, combine
the small per-block results with a window over blocks, and finish inside each block.
The result is exact, and no task holds more than one block of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def _with_block(df: DataFrame, order_col: str, block: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))


def running_count(df: DataFrame, keys: list[str], order_col: str, out: str,
                  block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: rows of the same ``keys`` whose ``order_col`` is at most this row's.

    ``order_col`` must be unique within a group (for example ``seq`` after removing
    copies of a message).
    """
    d = _with_block(df, order_col, block)
    per_block = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(*keys, "_blk",
                               F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    return (d.join(offsets, [*keys, "_blk"])
            .withColumn(out, (F.col("_before") + F.row_number().over(inside)).cast("long"))
            .drop("_blk", "_before"))


def running_max_before(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                       out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` among rows of the same keys with lower
    ``order_col``; null for the first row of a group."""
    d = _with_block(df, order_col, block)
    per_block = d.groupBy(*keys, "_blk").agg(F.max(value_col).alias("_m"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "_blk", F.max("_m").over(earlier).alias("_carry"))
    inside = (Window.partitionBy(*keys, "_blk").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (d.join(carry, [*keys, "_blk"])
            .withColumn(out, F.greatest(F.col("_carry"), F.max(value_col).over(inside)))
            .drop("_blk", "_carry"))


def _block_carry(d: DataFrame, keys: list[str], order_cols: list[str],
                 value_cols: list[str]) -> DataFrame:
    """Per (keys, block): for each value column, the last non-null value of all earlier
    blocks of the group."""
    order = F.struct(*[F.col(c) for c in order_cols])
    per_block = d.groupBy(*keys, "_blk").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_v_{c}")
        for c in value_cols])
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return per_block.select(*keys, "_blk", *[
        F.last(f"_v_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}")
        for c in value_cols])


def carry_forward_by(df: DataFrame, keys: list[str], block: F.Column, order_cols: list[str],
                     value_cols: list[str], inclusive: bool = True,
                     suffix: str = "_carried") -> DataFrame:
    """:func:`carry_forward` with explicit blocks: ``block`` is a column whose value
    rises with the ``order_cols`` order within a group (a time bucket, say), and
    ``order_cols`` order the rows inside a block."""
    d = df.withColumn("_blk", block)
    frame_end = Window.currentRow if inclusive else -1
    inside = (Window.partitionBy(*keys, "_blk").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, frame_end))
    out = d.join(_block_carry(d, keys, order_cols, value_cols), [*keys, "_blk"], "left")
    for c in value_cols:
        out = out.withColumn(
            f"{c}{suffix}",
            F.coalesce(F.last(c, ignorenulls=True).over(inside), F.col(f"_carry_{c}")))
    return out.drop("_blk", *[f"_carry_{c}" for c in value_cols])


def carry_forward(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str],
                  inclusive: bool = True, block: int = DEFAULT_BLOCK,
                  suffix: str = "_carried") -> DataFrame:
    """For each column in ``value_cols`` add ``<col><suffix>``: the last non-null value of
    that column in the group, in ``order_col`` order, up to and including this row
    (``inclusive``) or strictly before it."""
    return carry_forward_by(df, keys, F.floor(F.col(order_col) / F.lit(block)), [order_col],
                            value_cols, inclusive, suffix)
