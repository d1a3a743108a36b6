"""The cleaning stages on an invented corpus, and every corpus job on tables without rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from eventlens.llm import jobs

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(["ba", "lo", "mi", "ta", "ren"], k=3)) for _ in range(n))


def test_pipeline_drops_copies_leaks_and_wordless_texts_only(spark, scratch):
    rng = random.Random(5)
    texts = {i: _prose(rng, 120) for i in range(30)}
    item = _prose(rng, 60)
    copied = texts[3].split()
    copied[60] = "changed"
    dropped = {30: texts[3], 31: " ".join(copied), 32: f"{_prose(rng, 10)} {item} {_prose(rng, 10)}", 33: None, 34: "12 - 7", 35: ""}
    rows = [(i, t, "xa", f"s{i % 3}" if i % 5 else None, None) for i, t in (texts | dropped).items()]
    spark.createDataFrame([*rows, rows[7]], SCHEMAS["documents"]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], SCHEMAS["benchmark"]).write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    assert kept == [sorted([*range(33), 7]), [*range(30), 32], [*range(30)]]
    shards = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in shards} <= set(texts) and all(r["text"] == texts[r["doc_id"]] for r in shards)
    assert {r["shard"] for r in shards} == set(range(corpus_pipeline.SHARDS))


def test_one_document_of_each_group_stays_whatever_the_ids(spark, scratch):
    rng = random.Random(8)
    a, b, c, d, e = (_prose(rng, 80) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (4, c), (4, d), (5, f"{c} more"), (3, f"{d} more"), (None, e), (9, e), (None, None), (7, "")]
    docs = spark.createDataFrame([(i, t, "xa", None, None) for i, t in rows], SCHEMAS["documents"])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch).collect()
    want = [(None, a), (None, b), (4, c), (3, f"{d} more"), (9, e), (None, None), (7, "")]
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=repr) == sorted(want, key=repr)


def test_stages_pass_any_columns_through(spark, scratch):
    rng = random.Random(9)
    names = ["size", "score", "rejected", "position", "target", "source_size", "shard", "row_key", "text_key", "a.b"]
    rows = [(i, _prose(rng, 90), "xa", "s0", 7, *[f"{name} {i}" for name in names]) for i in range(12)]
    schema = SCHEMAS["documents"] + "".join(f", `{name}` string" for name in names)
    spark.createDataFrame([(1, "an item")], SCHEMAS["benchmark"]).write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES:
        docs.write.parquet(f"{scratch}/{name}")
        docs = stage(spark, spark.read.parquet(f"{scratch}/{name}"), scratch)
        assert docs.columns[:15] == ["doc_id", "text", "lang", "source", "n_chars", *names]
        assert {tuple(row)[:15] for row in docs.collect()} == set(rows)
    assert docs.columns[15:] == ["new_shard"]


@pytest.mark.parametrize("job", [
    jobs.similar_embeddings, jobs.repeated_passages, jobs.language_model_scores, jobs.page_texts, jobs.benchmark_leaks,
    jobs.documents_without_shared_lines, jobs.balanced_shards, jobs.near_duplicate_components, jobs.curriculum_mix, jobs.document_languages, jobs.secret_spans,
    corpus_pipeline.run], ids=lambda job: job.__name__)
def test_tables_without_rows_give_none(spark, scratch, job):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).count() == 0
