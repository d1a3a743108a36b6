"""Mixing sources to target weights along a curriculum.

Each source gets a share of the words of the mix, and a weight schedule over training time.
Its documents, in hashed order, form a tape that is read again from the start until the share
is filled. The integral of the schedule says how many words the source has given by any time;
its inverse gives each document the time at which it is read. Everything here is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)     # of the sources in code point order, repeating
SHARE = 1.5             # words of the mix per word of the input
MOST_PASSES = 2         # of a source at most
#: Weight at the start and the end of training, for each of WEIGHTS: broad sources fade out.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
BLOCK_ROWS = 2_000     # rows of one source that are ordered together


def word_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most_passes: float = MOST_PASSES, schedules: tuple = SCHEDULES) -> DataFrame:
    """``sources`` (source, source_size) with the ``target`` of each and its schedule.

    Targets are in proportion to the weights, but never above ``most_passes`` times the source;
    what such sources cannot take is shared out again. With the sources in order of the level at
    which they fill up, the common level is the first that leaves the rest unfilled.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                                       (F.col("rank") % len(values) + 1).cast("int"))
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = (filled.rowsBetween(Window.unboundedPreceding, -1),
                     filled.rowsBetween(0, Window.unboundedFollowing))
    levels = (sources.withColumn("rank", F.row_number().over(named) - 1)
              .withColumn("weight", pick(weights))
              .withColumn("opening", pick([s[0] for s in schedules]))
              .withColumn("closing", pick([s[1] for s in schedules]))
              .withColumn("most", F.col("source_size") * F.lit(float(most_passes)))
              .withColumn("full_at", F.col("most") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) * share
                                    - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after)))
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(
        Window.partitionBy())["level"]
    return (levels.withColumn("common", level)
            .withColumn("target", F.least("most", F.coalesce(F.col("common") * F.col("weight"), "most")))
            .select("source", "source_size", "target", "opening", "closing", "source_rows"))


def _position(offset: Column) -> Column:
    """Training time in [0, 1] at which a source has given ``offset`` of its target's words.

    The schedule runs in a line from ``opening`` to ``closing``; this inverts its integral.
    """
    a, b = F.col("opening"), F.col("closing")
    area = F.when(F.col("target") > 0, offset / F.col("target")).otherwise(0.0) * (a + b) / 2
    root = F.sqrt(F.greatest(a * a + 2 * (b - a) * area, F.lit(0.0)))
    return F.least(F.when(a + root > 0, 2 * area / (a + root)).otherwise(0.0), F.lit(1.0))


def mix_sources(docs: DataFrame, size: Column | None = None, **settings) -> DataFrame:
    """``docs`` (doc_id, text, source) with what the mix takes of each row.

    Adds ``size`` (words), the source's ``source_size`` and ``target``, ``taken`` (words taken,
    repeats counted), ``offset`` (words of the source before the row) and ``position`` (training
    time of its first reading). A source's ``taken`` sums up to its target, rounded: the last
    reading may end within a row. Rows without words take no part (taken 0); a null source is a
    source of its own. ``size`` names the words of a row where they are already counted. The order of rows comes from hashes of their values, so runs agree; equal
    rows are interchangeable.
    """
    sized = docs.withColumn("size", word_count(F.col("text")) if size is None else size)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("source_rows"))
    # A source's rows are cut into blocks by hash, so that its order needs no single task.
    hashed = (sized.withColumn("place", F.xxhash64("doc_id", "size"))
              .join(source_targets(sources, **settings).withColumnRenamed("source", "of_source"),
                    F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
              .withColumn("block", F.pmod(F.shiftright("place", 20),
                                          F.ceil(F.col("source_rows") / BLOCK_ROWS)))
              .withColumn("place", F.xxhash64("place")))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (hashed.groupBy("source", "block").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("of_source"), F.col("block").alias("of_block"),
                      F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before")))
    inside = (Window.partitionBy("source", "block").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (hashed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(blocks, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
            .withColumn("offset", F.col("words_before") + F.col("inside"))
            .withColumn("passes", passes)
            .withColumn("rest", F.round(F.col("target")).cast("long") - F.col("passes") * F.col("source_size"))
            .withColumn("taken", F.col("passes") * F.col("size") + F.greatest(
                F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("offset"))))
            .withColumn("position", _position(F.col("offset")))
            .select(*docs.columns, "size", "source_size", "target", "taken", "offset", "position",
                    "opening", "closing"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Rows with a ``position``, sorted by it across all partitions."""
    return mixed.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def curriculum(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs`` once for each reading, sorted by training time.

    Readings are of whole documents: one that ends within a document counts if it has read at
    least half of it. A row of two readings appears twice.
    """
    mixed = mix_sources(docs, **settings)
    readings = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(0)
    read = (mixed.withColumn("readings", readings.cast("int")).where("readings > 0")
            .withColumn("reading", F.explode(F.sequence(F.lit(0), F.col("readings") - 1)))
            .withColumn("position", _position(F.col("offset") + F.col("reading") * F.col("source_size"))))
    return in_training_order(read).select(*docs.columns)
