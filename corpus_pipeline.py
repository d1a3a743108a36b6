"""Cleaning a corpus for training: the stages that turn the documents table into shards.

Every stage takes ``(spark, docs, base_dir)`` and returns the documents that it keeps; its result
is written before the next one reads it. All but the last return the columns of ``documents``. Null texts and texts
without words go with the first stage; ids may be null or repeated; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.decontamination import contaminated
from eventlens.llm.languages import fit_languages, identify_languages
from eventlens.llm.mixing import curriculum
from eventlens.llm.near_duplicates import near_duplicate_groups
from eventlens.llm.sharding import shard_documents
from eventlens.llm.stored import stored

SHARDS = 16


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def any_columns(stage: Callable) -> Callable:
    """``stage`` for documents with further columns of any name: they pass through it as one column, which
    clashes with none that the stage adds."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, base_dir)
        known = [c for c in docs.columns if c in COLUMNS]
        packed = docs.select(*known, F.struct(*[F.col(f"`{c}`") for c in others]).alias("passed_through"))
        kept = stage(spark, packed, base_dir)
        added = [F.col(c).alias(c if c not in others else f"new_{c}") for c in kept.columns if c not in packed.columns]
        return kept.select(*[F.col("passed_through")[c].alias(c) if c in others else c for c in docs.columns], *added)

    return run_stage


@any_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language of the corpus; texts without letters or far from all of them go."""
    return identify_languages(docs, fit_languages(docs), docs.columns).where("not rejected").select(*docs.columns)


@any_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one of the smallest doc_id, null ids last.

    Rows are told apart by all their values, as ids may be null or repeated.
    """
    # A hash passes over nulls, so it also takes in which values are null.
    keyed = docs.withColumn("row_key", F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns]))
    rows = near_duplicate_groups(keyed, ["doc_id", "row_key"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = (rows.groupBy("group_key", F.when(F.col("group_key").isNull(), F.col("row_key")).alias("alone"))
            .agg(first["row_key"].alias("row_key")).select("row_key"))
    same = Window.partitionBy("row_key").orderBy("row_key")
    return (keyed.join(kept, "row_key", "left_semi").withColumn("nth", F.row_number().over(same))
            .where("nth = 1").select(*docs.columns))


@any_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table in good part."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    leaks = stored(contaminated(docs, benchmark).select(
        F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key")).distinct(), "leaks")
    return docs.join(leaks, F.expr("doc_id <=> leak_id and xxhash64(text) = leak_key"), "left_anti")


@any_columns
def mix_by_curriculum(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents as often as the mix reads them, in the order of training."""
    return curriculum(docs)


@any_columns
def cut_into_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with their ``shard`` (``new_shard`` if they have such a column already); shards follow
    the order of training."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_by_curriculum),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table of ``base_dir``, each written before the next."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
