"""The operators applied to a folder of tables; each job takes ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.decontamination import contaminated
from eventlens.llm.html_text import extract_text
from eventlens.llm.line_repeats import drop_shared_lines
from eventlens.llm.languages import fit_languages, identify_languages
from eventlens.llm.mixing import in_training_order, mix_sources, word_count
from eventlens.llm.near_duplicates import near_duplicates
from eventlens.llm.credentials import SECRETS, find_secrets, spans_text
from eventlens.llm.neighbours import nearest_neighbours
from eventlens.llm.repeats import remove_repeats
from eventlens.llm.scoring import score_texts
from eventlens.llm.sharding import byte_shards, text_size
from eventlens.llm.stored import stored
from eventlens.llm.token_alignment import align_tokenizers

SHARDS = 16


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out(parts: int) -> Column:
    """One part in ``parts`` of the documents, by checksum of the id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2, F.lit(False))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 16 contiguous shards of nearly equal bytes."""
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return byte_shards(docs, ["doc_id", "text_crc32"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the component of near duplicates that each belongs to."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def curriculum_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of the sources takes of every document, in the order in which training first reads them."""
    counted = stored(_table(spark, base_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("words")), "word_counts")
    return in_training_order(mix_sources(counted, F.col("words"))).select("doc_id", "size", "source_size", "target", "taken", "source", "position")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; labels of the held-out quarter are not used."""
    docs = _table(spark, base_dir, "documents")
    model = fit_languages(docs.where(~held_out(4)))
    return (identify_languages(docs, model, ["doc_id"])
            .select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "rejected"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item and the tiles found."""
    return contaminated(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark")).drop("text_key")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where they are."""
    found = find_secrets(_table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*SECRETS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, SECRETS), F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    return remove_repeats(_table(spark, base_dir, "documents")).drop("kept_text")


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, base_dir, "pages"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document by a model of six sevenths of them."""
    docs = _table(spark, base_dir, "documents")
    return score_texts(docs, ~held_out(7)).withColumn("held_out", held_out(7)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines of every document many others hold, and a digest of the rest."""
    kept = drop_shared_lines(_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document. Their files lie in the folder
    ``tokenizers``, by default the one that TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, base_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                            f"{folder}/piece_bpe_32k.model")
