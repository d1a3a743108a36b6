"""A manifest of a dataset as a Merkle tree, to prove that a document is unchanged.

Every document is a leaf. The leaves of a source, in order of doc_id, form a tree in which ``FAN``
neighbours have one parent; the roots of the sources, in order, form another, whose root seals the
dataset. A document and the digests beside its way up, its path, are enough to compute that root again.

Documents are numbered along one range sort. A level of a tree lives in the rows of the first leaf below
each node, ``FAN ** level`` rows apart: lag and lead at that offset, masked by the node's slot in its run
and the length of the run, fetch its siblings, and the row of a first child hashes the parent. Blocks of
``FAN ** LEVELS`` leaves climb by themselves, and their tops are the leaves of the next round, so no
task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.stored import stored

FAN = 3
LEVELS = 7  # that one block of leaves climbs at once
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts joined, as lowercase hex text."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(**changed: Column) -> Column:
    """The leaf of a document: each of :data:`FIELDS` with its length in bytes, ``-`` for a null.
    A column given by name takes the place of the document's own."""
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(field, FIELDS))


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (tree, digest, ...) with their ``place`` in the tree from 0 and its ``total``."""
    # The tie-break keeps many equal rows from filling one partition.
    by = ["tree", *order, "digest", "tie"]
    ranged = stored(leaves.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*by)
                    .sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
                    .withColumn("part", F.spark_partition_id()).drop("tie"), "leaves")
    tree = Window.partitionBy("tree")
    starts = (ranged.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
              .withColumn("before", F.sum("rows").over(tree.orderBy("part")) - F.col("rows"))
              .withColumn("total", F.sum("rows").over(tree)))
    return (ranged.join(starts, ["tree", "part"]).withColumn("place", F.col("before") + F.col("at") - F.col("first"))
            .drop("part", "at", "rows", "first", "before"))


def _climb_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Each node's ``path`` inside its block, and the ``top`` of the block in its first row."""
    block = Window.partitionBy("tree", "block").orderBy("place")
    out = nodes.withColumn("block", F.expr(f"place div {FAN ** levels}")).withColumn("top", F.col("digest"))
    for level in range(levels):
        step = FAN ** level
        length = F.expr(f"(total + {step - 1}) div {step}")  # nodes of the tree on this level
        number = F.expr(f"place div {step}")
        slot, climbs = number % FAN, F.col("top").isNotNull() & (length > 1)
        left = [F.when(slot >= k, F.lag("top", k * step).over(block)) for k in range(FAN - 1, 0, -1)]
        right = [F.when((slot + k < FAN) & (number + k < length), F.lead("top", k * step).over(block))
                 for k in range(1, FAN)]
        out = (out.withColumn("beside", F.when(climbs, F.struct(F.concat_ws("", *left).alias("left"),
                                                                F.concat_ws("", *right).alias("right"))))
               .withColumn("top", F.when(climbs & (slot == 0), digest(F.col("top"), F.col("beside.right")))
                           .when(length == 1, F.col("top")))
               .withColumnRenamed("beside", f"beside_{level}"))
    # A node's siblings stand in the row of its first leaf; the other leaves below it take them from there.
    steps = [f"beside_{level}" for level in range(levels)]
    until = block.rowsBetween(Window.unboundedPreceding, 0)
    path = F.array_compact(F.array(*[F.last(step, ignorenulls=True).over(until) for step in steps]))
    return out.withColumn("path", path).drop(*steps)


def _climb(nodes: DataFrame, longest: int) -> DataFrame:
    """``nodes`` (tree, place, total, digest, ...) with their ``path`` to the ``root`` of their tree, which
    has at most ``longest`` nodes."""
    levels = 1
    while levels < LEVELS and FAN ** levels < longest:
        levels += 1
    span = FAN ** levels
    climbed = stored(_climb_blocks(nodes, levels), "nodes")
    tops = climbed.where(F.col("place") % span == 0).select(
        "tree", F.col("block").alias("place"), F.expr(f"(total + {span - 1}) div {span}").alias("total"),
        F.col("top").alias("digest"))
    if longest > span:
        above = _climb(tops, -(-longest // span))
    else:
        above = tops.withColumn("root", F.col("digest")).withColumn(
            "path", F.array().cast("array<struct<left: string, right: string>>"))
    above = above.select("tree", F.col("place").alias("block"), F.col("path").alias("upper"), "root")
    return (climbed.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "upper"))
            .drop("block", "upper", "top"))


def _trees(leaves: DataFrame, order: list[str]) -> DataFrame:
    nodes = _numbered(leaves, order)
    return _climb(nodes, nodes.agg(F.max("total")).first()[0] or 1).drop("place", "total")


def merkle_manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, the columns ``keep``, ``leaf``, ``subroot`` of its source, ``root``
    of the dataset, and ``path``, the digests to the left and right of its way up, level by level.

    Leaves of one source stand in order of doc_id, nulls first, and then of their digests; rows without a
    source form the first source. Repeated rows are leaves of their own. An empty table has no rows.
    """
    # A letter before each source keeps their order and sets the null apart from an empty name.
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), leaf_digest().alias("digest"), F.struct("doc_id", *keep).alias("row"))
    sealed = stored(_trees(leaves, ["row.doc_id"]), "trees")
    sources = sealed.groupBy("tree").agg(F.first("root").alias("digest")).withColumnRenamed("tree", "source_tree")
    above = _trees(sources.withColumn("tree", F.lit("")), ["source_tree"]).select(
        F.col("source_tree").alias("tree"), F.col("path").alias("upper"), F.col("root").alias("dataset_root"))
    return sealed.join(above, "tree").select(
        "row.*", F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
        F.col("dataset_root").alias("root"), F.concat("path", "upper").alias("path"))


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to: equal to the dataset's only for the leaf that was sealed."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def path_digest(path: Column) -> Column:
    """A digest of all digests of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
