"""Near duplicates by exact Jaccard similarity of word shingles, found with PartEnum signatures.

A text's set holds its distinct runs of ``WIDTH`` words. Sets are compared in three steps:

1. *Shared features.* Hashes of all shingles meet in buckets. Only shingles that at least
   two different sets hold can count towards an overlap, so a set whose shared part is below
   the threshold has no partner and drops out. Nearly all texts end here.
2. *Signatures.* Two sets of a size band with the required similarity differ in at most k
   features. With the feature domain split by hash into k + 1 partitions, they agree in at
   least one whole partition, and the hash of a set's features in one partition is a
   signature. A set signs for its own band and the next larger one, which covers every pair
   of sizes that can reach the threshold. Bands up to ``SINGLE`` features give each feature
   a partition of its own.
3. *Links.* Sets that share a signature are compared on their features. To keep a group of n
   near copies from costing n squared, the sets of a signature are first compared with its
   most central member only, the one that shares most signatures with others: near copies are
   closer to their original than to one another. Then every pair of sets that are still apart is
   compared, unless the parities of their features in ``PARITIES`` slots already differ in more
   places than a link allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.packs import bucket_count, buckets_of, joined, narrow, pack, widen
from eventlens.llm.stored import components, stored
from eventlens.llm.words import find_words, mix, slices

WIDTH = 5       # words in a shingle
PERCENT = 75    # least Jaccard similarity of a link
SINGLE = 128    # largest size band that signs with single features
PARITIES = 1024
HASH_BYTES = 6  # of a shingle's hash that are kept
HELD_SHINGLES = 1_000_000  # in a task's memory before it writes them out

PACKED = "settled boolean, bucket long, counts binary, sets binary, sizes binary, features binary"


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, one text after the other; their number; a key per set.

    Equal sets have equal keys, which are odd; a text without words has key 0.
    """
    found = find_words(texts)
    hashes, runs = found.windows(found.hashes(lower=True), width, short=True)
    owners = np.repeat(np.arange(len(texts), dtype=np.uint64), runs)
    both = np.sort((owners << np.uint64(48)) | (hashes >> np.uint64(16)))
    both = both[np.append(True, both[1:] != both[:-1])[:len(both)]]
    sizes = np.bincount((both >> np.uint64(48)).astype(np.int64), minlength=len(texts))
    features = both & np.uint64((1 << 48) - 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(features + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    keys = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)) | np.uint64(1)
    return features, sizes, np.where(sizes > 0, keys, np.uint64(0)).view(np.int64)


def shingle_profiles(docs: DataFrame, keep: list[str], width: int = WIDTH) -> DataFrame:
    """Per row of ``docs``: the columns ``keep``, ``set_key`` and ``n_shingles``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, sizes, keys = _shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_pydict({
                    **{name: part.column(name) for name in keep}, "set_key": pa.array(keys, mask=keys == 0),
                    "n_shingles": pa.array(sizes.astype(np.int64))})

    schema = docs.select(*keep).schema.add("set_key", "long").add("n_shingles", "long")
    return docs.select(*keep, "text").mapInArrow(run, schema)


def _packed(settled: bool, buckets: np.ndarray, owner: np.ndarray, features: np.ndarray,
            keys: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    rows = pack(buckets, owner, {"features": narrow(features, HASH_BYTES)},
                {"sets": keys, "sizes": sizes.astype(np.int32)})
    return pa.RecordBatch.from_pydict(
        {"settled": pa.array(np.full(rows.num_rows, settled)),
         **{k: rows.column(k) for k in ("bucket", "counts", "sets", "sizes", "features")}})


def _feature_buckets(features: np.ndarray, buckets: int) -> np.ndarray:
    return buckets_of(features << np.uint64(16), buckets)


def _set_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return buckets_of(mix(keys.view(np.uint64)), buckets)


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorting order of ``values``, where each group of equals starts, and the group of each."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _scatter(width: int, buckets: int):
    """Sends each shingle to the bucket of its hash.

    Shingles that several sets of one task hold are known to be shared: these go on to their
    sets at once, and one marker (set 0) tells the bucket. So a shingle or copy found in very
    many texts arrives once per task, not once per text.
    """
    def flush(held: list) -> Iterator[pa.RecordBatch]:
        features, sizes, keys = map(np.concatenate, zip(*held))
        held.clear()  # several tasks share an executor's memory
        first = np.zeros(len(keys), bool)
        first[np.unique(keys, return_index=True)[1]] = True
        features, sizes, keys = features[np.repeat(first, sizes)], sizes[first], keys[first]
        if not len(features):
            return
        order, starts, group = _groups(features)
        several = np.diff(np.append(starts, len(order))) > 1
        marks = features[order[starts[several]]]
        known = np.empty(len(order), bool)
        known[order] = several[group]
        del order, starts, group
        owner = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)
        if known.any():
            yield _packed(True, _set_buckets(keys, buckets)[owner[known]], owner[known],
                          features[known], keys, sizes)
        alone = ~known
        features = np.concatenate([features[alone], marks])
        owner = np.concatenate([owner[alone], np.full(len(marks), len(keys), np.int32)])
        yield _packed(False, _feature_buckets(features, buckets), owner, features,
                      np.append(keys, 0), np.append(sizes, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, values = [], 0
        for batch in batches:
            for part in slices(batch):
                held.append(_shingle_sets(part.column("text"), width))
                values += len(held[-1][0])
                if values >= HELD_SHINGLES:
                    yield from flush(held)
                    values = 0
        if held:
            yield from flush(held)

    return run


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features, the owner of each, and keys and sizes of the owners."""
    counts = np.frombuffer(joined(table, "counts"), np.uint32)
    return (widen(joined(table, "features"), HASH_BYTES), np.repeat(np.arange(len(counts)), counts),
            np.frombuffer(joined(table, "sets"), np.int64), np.frombuffer(joined(table, "sizes"), np.int32))


def _shared(buckets: int):
    """Sends the features that at least two sets hold on to the buckets of their sets."""
    def run(table: pa.Table) -> pa.Table:
        settled = table.filter(table.column("settled"))
        features, owner, keys, sizes = _read(table.filter(pc.invert(table.column("settled"))))
        if not len(features):
            return settled
        order, starts, group = _groups(features)
        held_by = keys[owner[order]]
        several = np.minimum.reduceat(held_by, starts) != np.maximum.reduceat(held_by, starts)
        at = np.sort(order[several[group] & (held_by != 0)])
        if not len(at):
            return settled
        rows = _packed(True, _set_buckets(keys, buckets)[owner[at]], owner[at], features[at], keys, sizes)
        return pa.concat_tables([settled, pa.Table.from_batches([rows]).cast(settled.schema)])

    return run


def _assemble(percent: int):
    """The shared features of each set, if enough for a partner."""
    def run(table: pa.Table) -> pa.Table:
        features, owner, keys, sizes = _read(table)
        order = np.lexsort((features, keys[owner]))
        features, keys, sizes = features[order], keys[owner[order]], sizes[owner[order]]
        new_set = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        new = new_set | np.append(True, features[1:] != features[:-1])[:len(keys)]
        features, keys, sizes, new_set = features[new], keys[new], sizes[new], new_set[new]
        starts = np.flatnonzero(new_set)
        counts = np.diff(np.append(starts, len(keys)))
        slots, odd = np.unique(np.repeat(np.arange(len(starts)), counts) * PARITIES
                               + (mix(features) % np.uint64(PARITIES)).astype(np.int64), return_counts=True)
        slots = slots[odd % 2 == 1]
        parities = np.zeros((len(starts), PARITIES // 64), np.uint64)
        np.bitwise_or.at(parities, (slots // PARITIES, slots % PARITIES // 64),
                         np.uint64(1) << (slots % 64).astype(np.uint64))
        enough = 100 * counts.astype(np.int64) >= percent * sizes[starts].astype(np.int64)
        cuts = np.append(0, np.cumsum(counts[enough])).astype(np.int32)
        return pa.table({
            "set_key": keys[starts[enough]], "size": sizes[starts[enough]],
            "features": pa.ListArray.from_arrays(
                cuts, pa.array(features[np.repeat(enough, counts)].astype(np.int64))),
            "parities": pa.ListArray.from_arrays(
                np.arange(enough.sum() + 1, dtype=np.int32) * parities.shape[1],
                pa.array(parities[enough].view(np.int64).ravel()))})

    return run


def sets_with_shared_features(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Sets that may have a partner: ``set_key``, ``size`` and the shared ``features``."""
    buckets = bucket_count(docs)
    return (docs.select("text").mapInArrow(_scatter(width, buckets), PACKED)
            .groupBy("bucket").applyInArrow(_shared(buckets), PACKED)
            .groupBy("bucket").applyInArrow(_assemble(percent),
                                            "set_key long, size int, features array<long>, parities array<long>"))


def band_limits(size: int, percent: int = PERCENT) -> tuple[int, int]:
    """Largest sizes of the band that holds ``size`` and of the next one."""
    limit = 4
    while limit < size:
        limit = -(-limit * 100 // percent)
    return limit, -(-limit * 100 // percent)


def signatures(features: np.ndarray, size: int, percent: int = PERCENT) -> np.ndarray:
    """The PartEnum signatures of one set, for its own size band and the next."""
    out, spread = [], mix(features.astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    for limit in band_limits(size, percent):
        if limit <= SINGLE:
            out.append(spread)
            continue
        partitions = 2 * limit * (100 - percent) // (100 + percent) + 1
        part = (spread % np.uint64(partitions)).astype(np.int64)
        sums = np.zeros(partitions, np.uint64)
        np.add.at(sums, part, mix(spread))
        held = np.unique(part)
        out.append(mix(sums[held] + held.astype(np.uint64) * np.uint64(limit)))
    return np.unique(np.concatenate(out)).view(np.int64)


def _signed(sets: DataFrame, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                signed = [signatures(f.values.to_numpy(zero_copy_only=False), n.as_py(), percent)
                          for f, n in zip(part.column("features"), part.column("size"))]
                yield pa.RecordBatch.from_pydict({
                    "signature": np.concatenate(signed),
                    "set_key": np.repeat(part.column("set_key").to_numpy(zero_copy_only=False),
                                         [len(s) for s in signed])})

    return sets.mapInArrow(run, "signature long, set_key long")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose similarity reaches the threshold."""
    side = lambda x: sets.select(F.col("set_key").alias(x), F.col("size").alias(f"size_{x}"),
                                 F.col("features").alias(f"features_{x}"))
    common = F.size(F.array_intersect("features_a", "features_b"))
    return (pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct().join(side("a"), "a").join(side("b"), "b")
            .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
            .withColumn("common", common)
            .where(F.expr(f"100L * common >= {percent}L * (size_a + size_b - common)"))
            .select("a", "b"))


def _central_pairs(signed: DataFrame) -> DataFrame:
    """Each set with the most central one of every signature that it shares."""
    centrality = signed.groupBy("set_key").agg(F.sum("sets").alias("shared"))
    central = (signed.join(centrality, "set_key").groupBy("signature")
               .agg(F.max(F.struct("shared", "set_key"))["set_key"].alias("b")))
    return signed.join(central, "signature").select(F.col("set_key").alias("a"), "b").distinct()


def _apart(signed: DataFrame, roots: DataFrame) -> DataFrame:
    """The sets of each signature that still has several components: signature, set_key, root and the
    ``largest`` component of the signature."""
    labelled = (signed.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
                .withColumn("root", F.coalesce("root", "set_key")))
    largest = (labelled.groupBy("signature", "root").agg(F.count("*").alias("n")).groupBy("signature")
               .agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    return labelled.join(largest, "signature").select("signature", "set_key", "root", "largest")


def _close_pairs(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of one signature and different components that may link: those outside the largest
    component with everything else."""
    # Features that no other set holds differ for certain.
    sketch = sets.select("set_key", "size", (F.col("size") - F.size("features")).alias("alone"), "parities")
    sketched = stored(apart.join(sketch, "set_key"), "apart")
    side = lambda x: sketched.select("signature", *[F.col(c).alias(f"{c}_{x}") for c in (
        "set_key", "root", "size", "alone", "parities")], (F.col("root") == F.col("largest")).alias(f"main_{x}"))
    differ = " + ".join(f"bit_count(parities_a[{i}] ^ parities_b[{i}])" for i in range(PARITIES // 64))
    return (side("a").where("not main_a").join(side("b"), "signature")
            .where("root_a <> root_b and (main_b or set_key_a < set_key_b)")
            .where(f"{100 + percent} * (alone_a + alone_b + {differ}) <= {100 - percent} * (size_a + size_b)")
            .select(F.col("set_key_a").alias("a"), F.col("set_key_b").alias("b")))


def linked_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components of the links between ``sets``: each linked set's ``node`` key and ``root``."""
    signed = stored(_signed(sets, percent), "signatures")
    sizes = signed.groupBy("signature").agg(F.count("*").alias("sets")).where("sets > 1")
    signed = stored(signed.join(sizes, "signature"), "signatures")  # most belong to one set alone
    links = stored(_links(_central_pairs(signed), sets, percent), "links")
    more = stored(_links(_close_pairs(_apart(signed, components(links)), sets, percent), sets, percent), "links")
    return components(links.unionByName(more))


def near_duplicate_groups(docs: DataFrame, keep: list[str], width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, ...): the columns ``keep``, doc_id among them,
    n_shingles, component_id as in :func:`near_duplicates`, and ``group_key``.

    The group key is the same for all rows of a group, whatever their ids, and null for texts without
    words, which stand alone.
    """
    profiles = stored(shingle_profiles(docs, keep, width), "profiles")
    roots = linked_sets(stored(sets_with_shared_features(docs, width, percent), "sets"), percent)
    firsts = profiles.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    grouped = (firsts.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
               .withColumn("root", F.coalesce("root", "set_key")))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = grouped.join(least, "root").select("set_key", "component_id", F.col("root").alias("group_key"))
    return (profiles.join(labels, "set_key", "left")
            .select(*keep, "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group_key"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Two texts link when the Jaccard similarity of their shingle sets is at least ``percent``
    hundredths; ``component_id`` is the smallest doc_id reachable by links. Texts with fewer
    than ``width`` words have their whole sequence as one shingle. Null texts and texts without
    words have no shingles and stand alone; repeated rows count as copies of one another.
    """
    return near_duplicate_groups(docs, ["doc_id"], width, percent).drop("group_key")
