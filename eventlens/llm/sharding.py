"""Contiguous shards of nearly equal bytes.

Rows are range-partitioned in their order. The byte totals of the partitions give each one
its global offset, a running sum inside the partition gives each row its own, and the line of
all bytes is cut at equal targets. A row belongs to the shard that holds its midpoint, so
shards are contiguous and differ from the target by less than one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventlens.llm.stored import stored


def text_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 and one for its end; a null text has only the end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def byte_shards(rows: DataFrame, order: list[str], shards: int, size: str = "size") -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard.

    ``order`` names the columns that order the rows; nulls come first and ties, also between
    repeated rows, are broken once and for all when the ordered rows are written. An empty table
    has no shards. Pass narrow rows: texts need not travel (see :func:`shard_documents`).
    """
    # The tie-break keeps one frequent key from filling one partition.
    ranged = stored(rows.withColumn("tie", F.monotonically_increasing_id())
                    .repartitionByRange(*order, "tie").withColumn("part", F.spark_partition_id()),
                    "ranged")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy(*order, "tie")
    placed = (ranged.join(F.broadcast(offsets), "part")  # one row per partition
              .withColumn("end", F.col("bytes_before") + F.sum(size).over(
                  inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("place", F.col("rows_before") + F.row_number().over(inside) - 1)
              .withColumn("shard", F.least(F.lit(shards - 1), F.expr(
                  f"(2 * end - {size}) * {shards} div (2 * all_bytes)")).cast("int")))
    placed = stored(placed.select(*rows.columns, "shard", "place"), "placed")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(first), "shard")  # one row per shard
            .withColumn("slot", F.col("place") - F.col("first"))
            .select(*rows.columns, "shard", "slot"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with their ``shard``, in the order of their files or else of ``doc_id``.

    Only the order and the size of each row are shuffled. The first row of each shard then
    tells every text its shard where it lies.
    """
    try:
        # Numbers in file names are padded, but only up to five digits.
        part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
        keyed = docs.select("*", F.struct(part.alias("part"), "_metadata.file_path", "_metadata.row_index").alias("row_order"))
    except AnalysisException:  # not read from files
        keyed = docs.withColumn("row_order", F.struct("doc_id", F.xxhash64("text")))
    narrow = keyed.select("row_order", text_size(F.col("text")).alias("size"))
    firsts = (byte_shards(narrow, ["row_order"], shards).groupBy("shard")
              .agg(F.min("row_order").alias("first")).where("shard > 0"))
    starts = firsts.agg(F.collect_list(F.struct("first", "shard")).alias("starts"))
    reached = F.expr("transform(filter(starts, x -> x.first <= row_order), x -> x.shard)")
    return (keyed.crossJoin(F.broadcast(starts))  # a single row, an item per shard
            .withColumn("shard", F.coalesce(F.array_max(reached), F.lit(0)))
            .select(*docs.columns, "shard"))
