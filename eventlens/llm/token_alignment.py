"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes. Where both cut at the same place a group ends; most groups hold one
token of each, with equal bytes. An A token and a B token are linked when their bytes overlap, and a pair of
ids counts the documents that link it, which tells which B id stands best for an A id.

1. Every text is encoded once. A table made beforehand maps each A id to the B id of the same bytes: the
   links of such pairs are kept by A id alone.
2. Pairs of equal bytes are counted in one vector over A's vocabulary per task. Only the other pairs are
   shuffled, and tasks add them up before.
3. Each document's links get their counts back: those of equal bytes from the summed vector, which is as long
   as the vocabulary and no longer, the others by a join.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.stored import stored
from eventlens.llm.words import slices

#: Where byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_BITS = 20  # of an id in a packed pair

LINKS = ("row_key long, doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "same array<int>, same_times array<int>, a array<int>, b array<int>, times array<int>")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it can be
    printed, else the next free one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizer:
    """``encode`` turns texts into lists of ids; ``pieces`` holds the bytes of each id."""

    encode: callable
    pieces: list[bytes]

    def __post_init__(self):
        self.lengths = np.array([len(p) for p in self.pieces], np.int64)


@cache
def byte_level_tokenizer(path: str) -> Tokenizer:
    """A byte-level BPE vocabulary file (JSON), applied to a space and the text.

    Its ids rank its merges, so tiktoken gives the same ids as the file's own library, in a fifth of the time.
    Special tokens have no place in it: their strings are plain text.
    """
    with open(path, encoding="utf-8") as file:
        stored_file = json.load(file)
    special = {token["id"] for token in stored_file["added_tokens"]}
    letters = _byte_letters()
    ids = stored_file["model"]["vocab"]
    pieces = [b""] * len(ids)
    for piece, i in ids.items():
        if i not in special:
            pieces[i] = bytes(letters[c] for c in piece)
    merges = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in stored_file["model"]["merges"]]
    if merges != sorted(merges):
        raise ValueError(f"the ids of {path} do not rank its merges")
    encoding = tiktoken.Encoding(path, pat_str=SPLIT, special_tokens={},
                                 mergeable_ranks={p: i for i, p in enumerate(pieces) if p})
    return Tokenizer(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], pieces)


@cache
def piece_tokenizer(path: str) -> Tokenizer:
    """A SentencePiece model with byte fallback, which puts the space before a text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), pieces)


@cache
def same_bytes(a_path: str, b_path: str) -> np.ndarray:
    """For each A id the B id of the same bytes, -1 if there is none."""
    ids = {piece: i for i, piece in enumerate(piece_tokenizer(b_path).pieces)}
    return np.array([ids.get(piece, -1) if piece else -1 for piece in byte_level_tokenizer(a_path).pieces])


def _encoded(texts: list[bytes | None], a: Tokenizer, b: Tokenizer) -> tuple[list[list[int]], list[list[int]]]:
    """Ids of each text under both; none where either does not give back a space and the text."""
    plain = [(text or b"").decode(errors="replace") for text in texts]
    both = a.encode(plain), b.encode(plain)
    for i, text in enumerate(texts):
        if not text or any(b"".join(map(t.pieces.__getitem__, ids[i])) != b" " + text for t, ids in zip((a, b), both)):
            both[0][i], both[1][i] = [], []
    return both


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.array([len(i) for i in ids], np.int64)
    return np.fromiter(chain.from_iterable(ids), np.int64, counts.sum()), counts


def _group_digests(ids: list[np.ndarray], groups: list[np.ndarray], counts: np.ndarray) -> list[str]:
    """SHA-256 of ``a1,a2|b1;a3|b2,b3`` for each document: the ids of each side by group."""
    order = np.argsort(np.concatenate([groups[0] * 2, groups[1] * 2 + 1]), kind="stable")
    group = np.concatenate([groups[0] * 2, groups[1] * 2 + 1])[order]
    last = np.append(group[1:] != group[:-1], True)[:len(group)]
    marks = np.where(last, np.where(group % 2 == 0, ord("|"), ord(";")), ord(",")).astype(np.uint8)
    values = np.concatenate(ids)[order]
    digits = np.zeros((len(values), 8), np.uint8)
    for place in range(7):  # from the right; leading zeros stay empty
        power = 10 ** place
        digits[:, 6 - place] = np.where((values >= power) | (place == 0), values // power % 10 + ord("0"), 0)
    digits[:, 7] = marks
    used = digits > 0
    ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[np.concatenate([[0], np.cumsum(counts)])]
    text = digits[used].tobytes()
    return [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends[:-1], ends[1:])]


def align(texts: list[bytes | None], a: Tokenizer, b: Tokenizer, same: np.ndarray) -> dict[str, pa.Array]:
    """Groups and links of each text, as the columns of :data:`LINKS` but for the first two."""
    (a_ids, a_counts), (b_ids, b_counts) = map(_flat, _encoded(texts, a, b))
    # One axis of bytes for all texts: both sides of a text have the same length.
    a_ends, b_ends = np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids])
    doc_ends = np.append(0, a_ends)[np.cumsum(a_counts)]
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    spans = np.union1d(a_ends, b_ends)  # between two cuts of either side exactly one pair overlaps
    per_doc = lambda ends: np.diff(np.searchsorted(ends, doc_ends, "right"), prepend=0)
    links, doc = per_doc(spans), np.repeat(np.arange(len(texts)), per_doc(spans))
    a_of, b_of = a_ids[np.searchsorted(a_ends, spans)], b_ids[np.searchsorted(b_ends, spans)]
    pairs, times = np.unique((doc << 2 * ID_BITS) | (a_of << ID_BITS) | b_of, return_counts=True)
    doc, a_of, b_of = pairs >> 2 * ID_BITS, (pairs >> ID_BITS) & (1 << ID_BITS) - 1, pairs & (1 << ID_BITS) - 1
    equal = same[a_of] == b_of

    def lists(values: np.ndarray, chosen: np.ndarray) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(np.bincount(doc[chosen], minlength=len(texts)))])
        return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(values[chosen].astype(np.int32)))

    digests = _group_digests([a_ids, b_ids], [np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)],
                             a_counts + b_counts)
    return {"n_a": pa.array(a_counts), "n_b": pa.array(b_counts), "n_groups": pa.array(per_doc(cuts)),
            "n_links": pa.array(links), "groups_sha256": pa.array(digests, pa.string()),
            "same": lists(a_of, equal), "same_times": lists(times, equal),
            "a": lists(a_of, ~equal), "b": lists(b_of, ~equal), "times": lists(times, ~equal)}


def token_links(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Groups and links of every row of ``docs`` (row_key, doc_id, text), see :data:`LINKS`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, same = byte_level_tokenizer(a_path), piece_tokenizer(b_path), same_bytes(a_path, b_path)
        for batch in batches:
            for part in slices(batch):
                columns = align(part.column("text").cast(pa.large_binary()).to_pylist(), a, b, same)
                yield pa.RecordBatch.from_pydict({k: part.column(k) for k in ("row_key", "doc_id")} | columns)

    return docs.select("row_key", "doc_id", "text").mapInArrow(
        run, LINKS.format(id=docs.schema["doc_id"].dataType.simpleString()))


def _same_counts(links: DataFrame, size: int) -> DataFrame:
    """Documents per A id that is linked with the B id of the same bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:  # a document names an id once
            held += np.bincount(batch.column("same").flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"a": pa.array(used.astype(np.int32)), "docs": pa.array(held[used])})

    return links.select("same").mapInArrow(run, "a int, docs long").groupBy("a").agg(F.sum("docs").alias("docs"))


def _vector(rows: DataFrame, column: str, size: int) -> np.ndarray:
    """``column`` of ``rows``, at most one per id of A, as a vector over its vocabulary."""
    table, out = rows.select("a", column).toArrow(), np.zeros(size, np.int64)
    out[table.column("a").to_numpy()] = table.column(column).to_numpy()
    return out


def _scored_same(links: DataFrame, docs_of: np.ndarray, best_of: np.ndarray) -> DataFrame:
    """``links`` with ``n_best`` and ``count_sum`` over the pairs of equal bytes."""
    context = links.sparkSession.sparkContext
    docs_of, best_of = context.broadcast(docs_of), context.broadcast(best_of)  # as long as the vocabulary
    columns = [c for c in links.columns if c not in ("same", "same_times", "a", "b", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy() for c in ("same", "same_times"))
            owner = np.repeat(np.arange(batch.num_rows), batch.column("same").value_lengths().to_numpy())
            docs = docs_of.value[ids]
            added = lambda values: pa.array(np.bincount(owner, values, batch.num_rows).astype(np.int64))
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | {
                "n_best": added(times * (docs == best_of.value[ids])), "count_sum": added(times * docs)})

    schema = links.select(*columns).schema.add("n_best", "long").add("count_sum", "long")
    return links.select(*columns, "same", "same_times").mapInArrow(run, schema)


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and of a SentencePiece model (B) line up in every text.

    One row per row of ``docs`` (doc_id, text): doc_id; the numbers of tokens, groups and links, n_a, n_b,
    n_groups and n_links; ``n_best``, links whose pair no other pair of that A id exceeds in documents;
    ``count_sum``, the documents of each link's pair, added up; and ``groups_sha256``. Every row counts as a
    document. Null and empty texts, and those that a tokenizer does not keep byte by byte, have no tokens:
    zeros, and an empty digest. An empty table gives no rows. Both files must lie where every executor can
    read them.
    """
    links = stored(token_links(docs.select(F.monotonically_increasing_id().alias("row_key"), "doc_id", "text"),
                               a_path, b_path), "token_links")
    size = len(byte_level_tokenizer(a_path).pieces)
    same = stored(_same_counts(links, size), "same_pairs")
    others = links.select("row_key", F.explode(F.arrays_zip("a", "b", "times")).alias("pair")).select("row_key", "pair.*")
    counted = stored(others.groupBy("a", "b").agg(F.count("*").alias("docs")), "other_pairs")
    best = (same.unionByName(counted.select("a", "docs")).groupBy("a").agg(F.max("docs").alias("best")))
    ranked = counted.join(F.broadcast(best), "a")  # at most one row per id
    # The pairs outgrow a broadcast with the corpus; one way at every size keeps the cost in proportion.
    of_others = (others.join(ranked.hint("merge"), ["a", "b"]).groupBy("row_key")
                 .agg(F.sum(F.when(F.col("docs") == F.col("best"), F.col("times")).otherwise(0)).alias("other_best"),
                      F.sum(F.col("times") * F.col("docs")).alias("other_sum")))
    scored = _scored_same(links, _vector(same, "docs", size), _vector(best, "best", size))
    return scored.join(of_others, "row_key", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("other_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("other_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
