"""Benchmark passages in documents, found by greedy string tiling.

Tokens are runs of letters and digits, in lower case. A document and a benchmark item are
compared when they share a run of ``SEED`` tokens. Their common runs, by rolling Karp-Rabin
hashes, are then marked from the longest on, without overlap, until none of ``SEED`` tokens is
left. The marked share of the item is its coverage, which does not depend on the order of the
passages in the document.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import PUNCTUATION, find_words, positions, slices

SEED = 5            # tokens of the shortest tile
COVERAGE = 0.6      # least share of an item's tokens that makes a document contaminated
FILTER_SLOTS = 1 << 24


def _seeds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each run of ``SEED`` tokens (fewer, if the text has fewer), runs and tokens per text."""
    found = find_words(texts, PUNCTUATION)
    hashes, runs = found.windows(found.hashes(lower=True), SEED, short=True)
    return hashes, runs, found.counts


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Every seed of the items of ``benchmark`` (item_id, text): item_id, tokens, item_at, seed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, runs, tokens = _seeds(part.column("text"))
                row = np.repeat(np.arange(len(part)), runs)
                yield pa.RecordBatch.from_pydict({
                    "item_id": part.column("item_id").take(pa.array(row)), "tokens": tokens[row],
                    "item_at": positions(runs), "seed": hashes.view(np.int64)})

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(
        run, f"item_id {kind}, tokens long, item_at long, seed long")


def _seed_hits(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Runs of ``docs`` that may be seeds: a table of hash slots, of fixed size, sorts out the rest."""
    slot = F.shiftrightunsigned("seed", 40).cast("int")
    slots = seeds.select(slot.alias("slot")).distinct().toArrow().column("slot").to_numpy()
    table = np.zeros(FILTER_SLOTS, bool)
    table[slots] = True
    bits = docs.sparkSession.sparkContext.broadcast(np.packbits(table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(bits.value).astype(bool)
        for batch in batches:
            for part in slices(batch):
                hashes, runs, _ = _seeds(part.column("text"))
                hit = np.flatnonzero(known[hashes >> np.uint64(40)])
                row = pa.array(np.repeat(np.arange(len(part)), runs)[hit])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(row), "text_key": part.column("text_key").take(row),
                    "doc_at": positions(runs)[hit], "seed": hashes[hit].view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, f"doc_id {kind}, text_key long, doc_at long, seed long")


def tile(matches: list[tuple[int, int]], width: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy tiles (item_at, doc_at, length) from the places where runs of ``width`` tokens match.

    Takes the longest match of unmarked tokens again and again; of equal ones the first in the
    item, then in the document.
    """
    diagonals: dict[int, list[int]] = defaultdict(list)
    for i, j in set(matches):
        diagonals[j - i].append(i)
    heap = []
    for shift, starts in diagonals.items():
        starts.sort()
        first = last = starts[0]
        for i in [*starts[1:], None]:
            if i is None or i != last + 1:
                heap.append((first - last - width, first, first + shift))
                first = i
            last = i
    heapq.heapify(heap)
    in_item, in_doc, tiles = set(), set(), []
    while heap:
        length, i, j = heapq.heappop(heap)
        free = [t for t in range(-length) if i + t not in in_item and j + t not in in_doc]
        if len(free) == -length:
            tiles.append((i, j, -length))
            in_item.update(range(i, i - length))
            in_doc.update(range(j, j - length))
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= width:
                    heapq.heappush(heap, (start - k, i + free[start], j + free[start]))
                start = k
    return tiles


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, wholly or in good part.

    Takes ``docs`` (doc_id, text) and ``benchmark`` (item_id, text). Returns ``doc_id``,
    ``text_key`` (hash of the text, to tell rows that share a doc_id), ``item_id``, ``coverage``
    (marked share of the item's tokens), ``tiles`` and ``longest`` (tokens). An item of fewer than
    ``SEED`` tokens counts only where it is a document's whole text. Null and empty texts match
    nothing; repeated rows give one pair.
    """
    seeds = benchmark_seeds(benchmark)
    # Tiles that cover enough of an item hold at least this many different seeds of it.
    enough = F.col("seeds") * SEED >= F.col("tokens") * F.lit(coverage)
    pairs = (_seed_hits(docs, seeds).join(seeds, "seed")
             .groupBy("doc_id", "text_key", "item_id", "tokens")
             .agg(F.collect_set(F.struct("item_at", "doc_at")).alias("matches"))
             .withColumn("seeds", F.size(F.array_distinct("matches.item_at"))).where(enough))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked, tiles, longest = [], [], []
            for matches, tokens in zip(batch.column("matches"), batch.column("tokens").to_pylist()):
                at = matches.values
                found = tile(list(zip(at.field("item_at").to_pylist(), at.field("doc_at").to_pylist())),
                             min(SEED, tokens))
                marked.append(sum(t[2] for t in found) / tokens)
                tiles.append(len(found))
                longest.append(max(t[2] for t in found))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "text_key", "item_id")),
                 pa.array(marked, pa.float64()), pa.array(tiles, pa.int32()), pa.array(longest, pa.int32())],
                names=["doc_id", "text_key", "item_id", "coverage", "tiles", "longest"])

    schema = (pairs.select("doc_id", "text_key", "item_id").schema
              .add("coverage", "double").add("tiles", "integer").add("longest", "integer"))
    return pairs.mapInArrow(run, schema).where(F.col("coverage") >= coverage)
