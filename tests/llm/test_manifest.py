"""The dataset manifest against a plain tree over lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from eventlens.llm import manifest
from eventlens.llm.manifest import fold_path, leaf_digest, merkle_manifest, path_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _rows() -> list[tuple]:
    rows = [(i * 7 % 200 - 20, "big", "en", i, f"invented text {i}\nsecond line") for i in range(200)]
    rows += [(i, name, None, None, "é" * i) for name in ("", "b", "é", None) for i in range(10)]
    return rows + [(500, "alone", "de", 0, None), (None, "b", "en", 1, "x"), (None, "b", "en", 1, "x"), (3, "b", None, None, "ééé")]


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over ``nodes`` and the siblings on each node's way to it."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, n in enumerate(at):
            proofs[i] += "".join(nodes[k] for k in range(n - n % 3, min(n - n % 3 + 3, len(nodes))) if k != n)
        at = [n // 3 for n in at]
        nodes = [_sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def _expected(rows: list[tuple]) -> list[tuple]:
    sources: dict = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[name] = _tree([_leaf(r) for r in sources[name]])
    root, above = _tree([trees[name][0] for name in names])
    return [(row[0], _leaf(row), trees[name][0], root, _sha(trees[name][1][i] + above[n]))
            for n, name in enumerate(names) for i, row in enumerate(sources[name])]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # with few levels the trees climb in several rounds
    docs = spark.createDataFrame(_rows(), SCHEMA).withColumn("digest", F.lit("a clashing name")).repartition(3)
    sealed = merkle_manifest(docs).select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")))
    assert sorted(map(repr, map(tuple, sealed.collect()))) == sorted(map(repr, _expected(_rows())))


def test_only_unchanged_documents_lead_to_the_root(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    found = leaf_digest(text=F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    sealed = merkle_manifest(docs.withColumn("found", found), ("found", "source"))
    for row in sealed.withColumn("same", fold_path(F.col("found"), F.col("path")) == F.col("root")).collect():
        assert row["same"] == (row["source"] != "big" or row["doc_id"] % 2 == 1)


def test_small_and_empty_tables(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
    row = merkle_manifest(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).collect()[0]
    assert row["leaf"] == row["subroot"] == row["root"] == _leaf((1, None, None, None, None)) and row["path"] == []
