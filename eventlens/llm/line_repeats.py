"""Removing lines that many documents share, such as menus, notices and signatures.

Two lines are the same when their keys are: the line without white space at its ends, A-Z read as
a-z. Every document's distinct keys are exploded and hashed, and each hash counts its documents, which
tasks add up before they shuffle. The hashes over the threshold then meet the lines again, without their
text, and tell each document the positions to leave out.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
LEAST_CHARS = 40  # in the key of a line that may go
LEAST_DOCS = 5    # that hold it

HASH = ["hash_a", "hash_b"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _hashed(lines: DataFrame) -> DataFrame:
    """``key`` as 128 bits, so that different keys don't meet in a corpus of any size."""
    return lines.withColumn("hash_a", F.xxhash64("key")).withColumn("hash_b", F.xxhash64(F.lit(1), "key")).drop("key")


def shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Hashes of the long lines that at least ``least_docs`` rows of ``docs`` hold, each with the
    greatest doc_id of them, ``last_id``."""
    keys = F.array_distinct(F.filter(F.transform(_lines(F.col("text")), line_key),
                                     lambda key: F.char_length(key) >= least_chars))
    held = _hashed(docs.select("doc_id", F.explode(keys).alias("key")))
    return (held.groupBy(*HASH).agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_id"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` but for the sorted positions ``dropped``: the runs between them, one after the other."""
    begins = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
    ends = F.concat(dropped, F.array(F.size(lines)))
    runs = F.zip_with(begins, ends, lambda begin, end: F.slice(lines, begin + 1, end - begin))
    return F.flatten(runs)


def drop_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_lines, n_dropped and ``kept_text``.

    A line whose key has at least ``least_chars`` characters and stands in at least ``least_docs``
    documents goes from all of them but the one of the greatest doc_id. A null or empty text is one empty
    line. Every row counts as a document, so repeated rows count as copies and share what happens to them.
    A null doc_id is less than any other; lines that only such rows hold stay. An empty table gives none.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    places = (keyed.select("doc_id", "text_key", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
              .withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= least_chars).drop("line"))
    dropped = (_hashed(places).join(shared_lines(docs, least_chars, least_docs), HASH)
               .where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
               .groupBy(F.col("doc_id").alias("from_id"), F.col("text_key").alias("from_key"))
               .agg(F.sort_array(F.collect_set("at")).alias("dropped")))
    return (keyed.join(dropped, F.expr("doc_id <=> from_id and text_key = from_key"), "left")
            .withColumn("lines", _lines(F.col("text")))
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit("")))
                    .otherwise(F.array_join(_without(F.col("lines"), F.col("dropped")), "\n")).alias("kept_text")))
