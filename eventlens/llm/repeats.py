"""Removing long word sequences that repeat across documents, with fixed-block anchors.

A repeat is a run of ``WINDOW`` words that also starts in a document with a smaller doc_id.

1. *Anchors.* Every document is cut into blocks of ``BLOCK`` words that do not overlap; these form
   the index. Every rolling window of ``BLOCK`` words of all documents probes it. A repeat is at
   least two blocks long, less one word, so it holds a whole indexed block of the other document.
2. *Extension.* Around each hit the full windows of ``WINDOW`` words are compared, and each learns
   the smallest doc_id that has it. Windows that follow one another make up the maximal repeat.
3. *Removal.* Words covered by a repeated window go.

Hashes travel packed (see ``packs``). What a task can settle among its own documents it does not
send, so a passage found in very many documents arrives once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.packs import FLUSH_VALUES, bucket_count, buckets_of, joined, narrow, pack, widen
from eventlens.llm.words import SEPARATOR, find_words, mix, positions, slices

WINDOW = 50
BLOCK = 25
ANCHOR_BYTES = 4    # of a block's hash within its bucket; a chance hit only costs a comparison
LAST = np.iinfo(np.int64).max  # stands for a null doc_id

PACKED = "settled boolean, bucket long, counts binary, rows binary, docs binary, near binary, far binary, hashes binary"


def _packed(settled: bool, bucket: np.ndarray, owner: np.ndarray, at: np.ndarray, rows: np.ndarray,
            docs: np.ndarray | None = None, hashes: np.ndarray | None = None, width: int = 8) -> pa.RecordBatch:
    """Places ``at`` in the rows ``owner``, by bucket; their last byte apart, so that the rest, mostly
    zeros, is compressed."""
    fields = {"near": narrow(at, 1), "far": narrow(at >> 8, 3)}
    about = {"rows": rows} | ({} if docs is None else {"docs": docs})
    packed = pack(bucket, owner, fields | ({} if hashes is None else {"hashes": narrow(hashes, width)}), about)
    none = pa.nulls(packed.num_rows, pa.binary())
    have = dict(zip(packed.schema.names, packed.columns))
    return pa.RecordBatch.from_pydict({"settled": pa.array(np.full(packed.num_rows, settled)), **{
        k: have.get(k, none) for k in ("bucket", "counts", "rows", "docs", "near", "far", "hashes")}})


def _places(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The owner and the place of each value, and the rows that own them."""
    counts = np.frombuffer(joined(table, "counts"), np.uint32)
    at = widen(joined(table, "near"), 1) | (widen(joined(table, "far"), 3) << np.uint64(8))
    return np.repeat(np.arange(len(counts)), counts), at.astype(np.int64), np.frombuffer(joined(table, "rows"), np.int64)


def _row_buckets(rows: np.ndarray, buckets: int) -> np.ndarray:
    return buckets_of(mix(rows.view(np.uint64)), buckets)


def _by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorting order, start of each group of equals, and the group of each value in that order."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(order)]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _probe(buckets: int):
    """Rolling blocks of every text, each in the bucket of its hash."""
    def flush(held: list) -> Iterator[pa.RecordBatch]:
        hashes, at = (np.concatenate([h[i] for h in held]) for i in (0, 1))
        rows = np.concatenate([h[3] for h in held])
        owner = np.repeat(np.arange(len(rows)), np.concatenate([h[2] for h in held]))
        if not len(hashes):
            return
        order, starts, group = _by_hash(hashes)
        by = owner[order]
        several = np.minimum.reduceat(by, starts) != np.maximum.reduceat(by, starts)
        known = np.empty(len(order), bool)
        known[order] = several[group]
        if known.any():
            yield _packed(True, _row_buckets(rows, buckets)[owner[known]], owner[known], at[known], rows)
        marks = hashes[order[starts[several]]]
        alone = ~known
        hashes = np.concatenate([hashes[alone], marks])
        yield _packed(False, buckets_of(hashes, buckets), np.append(owner[alone], np.full(len(marks), len(rows))),
                      np.append(at[alone], np.zeros(len(marks), np.int64)), np.append(rows, 0),
                      hashes=hashes, width=ANCHOR_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, values = [], 0
        for batch in batches:
            for part in slices(batch):
                found = find_words(part.column("text"))
                hashes, runs = found.windows(found.hashes(), BLOCK)
                long = found.counts >= WINDOW
                hashes, runs = hashes[np.repeat(long, runs)], runs[long]
                held.append((hashes, positions(runs), runs, part.column("row_key").to_numpy()[long]))
                values += len(hashes)
                if values >= FLUSH_VALUES:
                    yield from flush(held)
                    held, values = [], 0
        if held:
            yield from flush(held)

    return run


def _passed_on(settled: pa.Table, found: pa.RecordBatch | None) -> pa.Table:
    return settled if found is None else pa.concat_tables([settled, pa.Table.from_batches([found]).cast(settled.schema)])


def _anchored(buckets: int):
    """Places whose block is an indexed block and lies in several rows."""
    def run(table: pa.Table) -> pa.Table:
        settled, table = table.filter(table.column("settled")), table.filter(pc.invert(table.column("settled")))
        owner, at, rows = _places(table)
        if not len(at):
            return settled
        order, starts, group = _by_hash(widen(joined(table, "hashes"), ANCHOR_BYTES).astype(np.uint32))
        by = rows[owner[order]]
        hit = ((np.minimum.reduceat(by, starts) != np.maximum.reduceat(by, starts))
               & np.logical_or.reduceat(at[order] % BLOCK == 0, starts))
        keep = np.sort(order[hit[group] & (by != 0)])
        return _passed_on(settled, _packed(True, _row_buckets(rows, buckets)[owner[keep]], owner[keep], at[keep], rows)
                          if len(keep) else None)

    return run


def _gathered(table: pa.Table) -> pa.Table:
    """The sorted places of each row."""
    owner, at, rows = _places(table)
    order = np.lexsort((at, rows[owner]))
    keys, at = rows[owner[order]], at[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (at[1:] != at[:-1]))[:len(keys)]
    keys, at = keys[new], at[new].astype(np.uint32)
    cuts = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)]), len(keys))
    return pa.table({"at_row": keys[cuts[:-1]], "places": pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(at)])})


def _extend(buckets: int):
    """Full windows around the anchors; those of the task's smallest doc_id go to their bucket."""
    def flush(held: list) -> Iterator[pa.RecordBatch]:
        hashes, at, owner = (np.concatenate([h[i] for h in held]) for i in (0, 1, 2))
        rows, docs = (np.concatenate([h[i] for h in held]) for i in (3, 4))
        if not len(hashes):
            return
        order, starts, group = _by_hash(hashes)
        least = np.empty(len(order), np.int64)
        least[order] = np.minimum.reduceat(docs[owner[order]], starts)[group]
        later = docs[owner] > least
        if later.any():
            yield _packed(True, _row_buckets(rows, buckets)[owner[later]], owner[later], at[later], rows)
        first = ~later
        yield _packed(False, buckets_of(hashes[first], buckets), owner[first], at[first], rows, docs, hashes[first])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, values, rows = [], 0, 0
        for batch in batches:
            for part in slices(batch):
                found = find_words(part.column("text"))
                hashes, runs = found.windows(found.hashes(), WINDOW)
                # A window is compared if one of its blocks is anchored.
                places = part.column("places")
                anchored = np.frombuffer(b"".join(places.to_pylist()), np.uint32).astype(np.int64)
                anchored += np.repeat(found.first[:-1], pc.binary_length(places).to_numpy() // 4)
                seen = np.zeros(found.first[-1] + 2, np.int64)
                seen[anchored + 1] = 1
                seen = np.cumsum(seen)
                start = positions(runs) + np.repeat(found.first[:-1], runs)
                near = np.flatnonzero(seen[start + WINDOW - BLOCK + 1] > seen[start])
                held.append((hashes[near], positions(runs)[near], np.repeat(np.arange(len(part)), runs)[near] + rows,
                             part.column("row_key").to_numpy(), pc.fill_null(part.column("doc_id"), LAST).to_numpy()))
                values, rows = values + len(near), rows + len(part)
                if values >= FLUSH_VALUES:
                    yield from flush(held)
                    held, values, rows = [], 0, 0
        if held:
            yield from flush(held)

    return run


def _repeated(buckets: int):
    """Windows that start in a document with a smaller doc_id too."""
    def run(table: pa.Table) -> pa.Table:
        settled, table = table.filter(table.column("settled")), table.filter(pc.invert(table.column("settled")))
        owner, at, rows = _places(table)
        if not len(at):
            return settled
        docs = np.frombuffer(joined(table, "docs"), np.int64)
        order, starts, group = _by_hash(widen(joined(table, "hashes"), 8))
        by = docs[owner[order]]
        keep = np.sort(order[by > np.minimum.reduceat(by, starts)[group]])
        return _passed_on(settled, _packed(True, _row_buckets(rows, buckets)[owner[keep]], owner[keep], at[keep], rows)
                          if len(keep) else None)

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the words of its repeated windows."""
    for batch in batches:
        for part in slices(batch):
            found = find_words(part.column("text"))
            places = part.column("places").fill_null(b"")
            start = np.frombuffer(b"".join(places.to_pylist()), np.uint32).astype(np.int64)
            start += np.repeat(found.first[:-1], pc.binary_length(places).to_numpy() // 4)
            cover = np.zeros(len(found.starts) + 1, np.int64)
            np.add.at(cover, start, 1)
            np.add.at(cover, start + WINDOW, -1)
            kept = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
            text = np.searchsorted(found.first, kept, side="right") - 1
            n_kept = np.bincount(text, minlength=len(part))
            # The bytes of the kept words, and the separator after each but a text's last one.
            ends = found.ends[kept] + np.append(text[1:] == text[:-1], False)[:len(kept)]
            edge = np.zeros(len(found.data) + 2, np.int8)
            edge[found.starts[kept]] += 1
            edge[ends] -= 1
            inside = np.cumsum(edge, dtype=np.int8)[:len(found.data)].astype(bool)
            left = np.where(SEPARATOR[found.data], np.uint8(0x20), found.data)[inside]
            cuts = np.append(0, np.cumsum(inside))[found.offsets]
            view = memoryview(left.tobytes())
            texts = [view[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_words": found.counts, "n_removed": found.counts - n_kept,
                "kept_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
                "kept_text": pa.array([str(t, "utf-8") for t in texts], pa.string())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text) without its repeats.

    Returns doc_id, ``n_words``, ``n_removed``, ``kept_text`` (the other words, joined by single
    spaces) and its ``kept_sha256``. Windows are judged on the input, not on what is left. A null
    text has no words; a null doc_id counts as the largest; rows that share a doc_id never
    count as each other's source.
    """
    buckets = bucket_count(docs)
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    places = "at_row long, places binary"
    anchors = (keyed.select("row_key", "text").mapInArrow(_probe(buckets), PACKED)
               .groupBy("bucket").applyInArrow(_anchored(buckets), PACKED)
               .groupBy("bucket").applyInArrow(_gathered, places))
    # Both joins read the texts from one shuffle.
    spread = keyed.repartition("row_key")
    windows = (spread.join(anchors, F.col("row_key") == F.col("at_row"))
               .select("doc_id", "text", "row_key", "places").mapInArrow(_extend(buckets), PACKED)
               .groupBy("bucket").applyInArrow(_repeated(buckets), PACKED)
               .groupBy("bucket").applyInArrow(_gathered, places))
    return (spread.join(windows, F.col("row_key") == F.col("at_row"), "left")
            .select("doc_id", "text", "places").mapInArrow(
                _remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"))
