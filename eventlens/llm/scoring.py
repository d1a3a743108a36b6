"""Scoring texts with a language model that mixes the bits of hashed contexts.

A text is a sequence of words and one end. The probability of a word is that of its code, which the
contexts predict bit by bit (see :mod:`eventlens.llm.bit_mixing`), times the word's share of all words of
that code. The model is as large as the corpus: nothing is trained in one place. Every word travels to the
bucket of the word before it, where all that ever followed that word meets; there its contexts are counted
and its bits are scored. Only sums per text come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bit_mixing import CodeTree, code_of, code_scores
from eventlens.llm.packs import FLUSH_VALUES, bucket_count, buckets_of, joined, narrow, pack, widen
from eventlens.llm.stored import stored
from eventlens.llm.words import find_words, mix, slices

END = np.uint64(0x5E4D << 48 | 0x5E4D)  # stands for the hash of the end of a text
MOST_DEPTH = 16         # bits of a code
HELD_TOKENS = 1_000_000  # in a task's memory before it writes them out
GROUP = 500_000         # occurrences of one word whose followers meet in one bucket
SHARE = 200_000         # a word is split over buckets only above this part of all tokens, so few can be
WORD_BYTES, BEFORE_BYTES, CODE_BYTES = 6, 2, 2  # of the hashes that travel; the last two are read as np.uint16


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and its end, and the number of each text."""
    found = find_words(texts)
    out = np.full(len(found.starts) + len(texts), END)
    out[np.arange(len(found.starts)) + np.repeat(np.arange(len(texts)), found.counts)] = found.hashes(lower=True)
    return out, found.counts + 1


def _summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    return hashes[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def word_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """Occurrences of every token in ``texts``, in buckets: bucket, words, times, tokens, distinct."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list) -> pa.RecordBatch:
            hashes, counts = _summed(*(np.concatenate([h[i] for h in held]) for i in (0, 1)))
            packed = pack(buckets_of(hashes, buckets), np.zeros(len(hashes), np.int64),
                          {"words": hashes, "times": counts}, {})
            return packed.select(["bucket", "words", "times"])

        held, values = [], 0
        for batch in batches:
            for part in slices(batch):
                hashes = _tokens(part.column("text"))[0]
                held.append(_summed(hashes, np.ones(len(hashes), np.int64)))
                values += len(held[-1][0])
                if values >= FLUSH_VALUES:
                    yield flush(held)
                    held, values = [], 0
        if held:
            yield flush(held)

    def add(table: pa.Table) -> pa.Table:
        hashes, counts = _summed(np.frombuffer(joined(table, "words"), np.uint64), np.frombuffer(joined(table, "times"), np.int64))
        return pa.table({"bucket": table.column("bucket")[:1], "words": pa.array([hashes.tobytes()], pa.binary()),
                         "times": pa.array([counts.tobytes()], pa.binary()), "tokens": [int(counts.sum())], "distinct": [len(hashes)]})

    return (texts.select("text").mapInArrow(run, "bucket long, words binary, times binary").groupBy("bucket")
            .applyInArrow(add, "bucket long, words binary, times binary, tokens long, distinct long"))


@dataclass
class Corpus:
    """What every task knows of the training texts. Its size is bounded by MOST_DEPTH and SHARE."""

    tree: CodeTree
    frequent: np.ndarray    # words too frequent for one bucket, sorted by their lower bytes
    times: np.ndarray

    def times_of(self, words: np.ndarray) -> np.ndarray:
        """Occurrences of frequent words, 0 for others; the lower bytes of the hashes are enough."""
        if not len(self.frequent):
            return np.zeros(len(words), np.int64)
        words = words & np.uint64((1 << 8 * WORD_BYTES) - 1)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, self.times[at], 0)


def _corpus(counts: DataFrame, tokens: int, distinct: int) -> Corpus:
    depth = min(MOST_DEPTH, max(1, distinct.bit_length() - 2))
    least = max(GROUP, tokens // SHARE)

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for words, times in zip(batch.column("words"), batch.column("times")):
                yield np.frombuffer(words.as_py(), np.uint64), np.frombuffer(times.as_py(), np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, times in arrays(batches):
            codes, at = np.unique(code_of(words, depth), return_inverse=True)
            yield pa.RecordBatch.from_pydict({"code": codes, "mass": np.bincount(at, times + 1).astype(np.int64)})

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, times in arrays(batches):
            some = times > least
            yield pa.RecordBatch.from_pydict({"word": words[some].view(np.int64), "times": times[some]})

    weighed = counts.mapInArrow(weigh, "code long, mass long").groupBy("code").agg(F.sum("mass").alias("mass")).toArrow()
    masses = np.ones(1 << depth, np.int64)  # each code may also stand for one unknown word
    masses[weighed.column("code").to_numpy()] += weighed.column("mass").to_numpy()
    picked = counts.mapInArrow(pick, "word long, times long").toArrow()
    words = picked.column("word").to_numpy().view(np.uint64) & np.uint64((1 << 8 * WORD_BYTES) - 1)
    order = np.argsort(words)
    return Corpus(CodeTree(depth, masses), words[order], picked.column("times").to_numpy()[order])


def _followers(corpus, buckets: int):
    """Sends every word to the bucket of the word before it; a text starts after an end.

    What follows a very frequent word is split by text into classes of about GROUP words, each a context
    of its own. Copies of a text go once.
    """
    def flush(held: list) -> pa.RecordBatch:
        words, number, rows, learnt = (np.concatenate([h[i] for h in held]) for i in range(4))
        held.clear()
        keys, first, same = np.unique(rows, return_index=True, return_inverse=True)
        times = np.bincount(same, learnt, len(keys)).astype(np.int32)
        once = np.zeros(len(rows), bool)
        once[first] = True
        words, number, same = words[np.repeat(once, number)], number[once], same[once]
        starts, owner = np.cumsum(number) - number, np.repeat(same, number)
        last = np.roll(words, 1)
        last[starts] = END
        before = np.roll(last, 1)
        before[starts] = END
        classes = (corpus.value.times_of(last) // GROUP + 1).astype(np.uint64)
        own = mix(keys.view(np.uint64))[owner] % classes
        # A word of one class stays where its count is.
        bucket = buckets_of(np.where(classes > 1, mix(last + own), last), buckets)
        return pack(bucket, owner, {
            "last": narrow(last, WORD_BYTES), "before": narrow(mix(before), BEFORE_BYTES),
            "codes": narrow(code_of(words, corpus.value.tree.depth), CODE_BYTES)}, {"rows": keys, "learnt": times},
        ).select(["bucket", "counts", "rows", "learnt", "last", "before", "codes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, values = [], 0
        for batch in batches:
            for part in slices(batch):
                held.append((*_tokens(part.column("text")), part.column("row_key").to_numpy(),
                             part.column("learn").to_numpy(zero_copy_only=False)))
                values += len(held[-1][0])
                if values >= HELD_TOKENS:
                    yield flush(held)
                    values = 0
        if held:
            yield flush(held)

    return run


def _score_bucket(corpus, buckets: int):
    """Sums per text over the words of one bucket: how many there are, how many of the words before them were
    counted, the sum of log10(count + 1) of these, and the score of the words' codes.

    Over all buckets, the words before are the text's tokens: its end stands before its first word.
    """
    def run(sent: pa.Table, counted: pa.Table) -> pa.Table:
        # Millions of words meet here: each column is read by itself, and kept no wider than it has to be.
        number = np.frombuffer(joined(sent, "counts"), np.uint32)
        rows, first, same = np.unique(np.frombuffer(joined(sent, "rows"), np.int64), return_index=True, return_inverse=True)
        learnt = np.bincount(same, np.frombuffer(joined(sent, "learnt"), np.int32), len(rows)).astype(np.int32)
        once = np.zeros(len(number), bool)
        once[first] = True  # copies of a text may come from several tasks
        kept, owner = np.repeat(once, number), np.repeat(same[once].astype(np.int32), number[once])
        last = widen(joined(sent, "last"), WORD_BYTES)[kept]
        order = np.lexsort((owner, last))
        last, owner = last[order], owner[order]
        before, codes = (np.frombuffer(joined(sent, name), np.uint16)[kept][order] for name in ("before", "codes"))
        del kept, order

        words = np.frombuffer(joined(counted, "words"), np.uint64) & np.uint64((1 << 8 * WORD_BYTES) - 1)
        order = np.argsort(words)
        words = np.append(words[order], np.uint64(1 << 63))
        times = np.append(np.frombuffer(joined(counted, "times"), np.int64)[order], 0)
        starts = np.flatnonzero(np.append(True, last[1:] != last[:-1])[:len(last)])
        each = last[starts]
        at = np.searchsorted(words, each)
        split = corpus.value.times_of(each)
        times = np.where(split > 0, split, np.where(words[at] == each, times[at], 0))
        of_each = lambda values: np.repeat(values, np.diff(np.append(starts, len(last))))

        tree = corpus.value.tree
        scores = code_scores(tree, codes, last, before, learnt[owner])
        scores -= tree.shares[codes]
        add = lambda values, kind: np.bincount(owner, values, len(rows)).astype(kind)
        packed = pack(buckets_of(mix(rows.view(np.uint64)), buckets), np.arange(len(rows)), {}, {
            "rows": rows, "tokens": add(None, np.int32), "known": add(of_each(times > 0), np.int32),
            "logs": add(of_each(np.log10(times + 1)), np.float64), "scores": add(scores, np.float32)})
        return pa.Table.from_batches([packed]).select(["bucket", "rows", "tokens", "known", "logs", "scores"])

    return run


def _gather(table: pa.Table) -> pa.Table:
    rows, at = np.unique(np.frombuffer(joined(table, "rows"), np.int64), return_inverse=True)
    add = lambda name, kind: np.bincount(at, np.frombuffer(joined(table, name), kind), len(rows))
    return pa.table({"at_row": rows, "n_tokens": add("tokens", np.int32).astype(np.int64),
                     "n_known": add("known", np.int32).astype(np.int64), "logs": add("logs", np.float64),
                     "scores": add("scores", np.float32)})


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model of the rows that ``learn`` selects.

    Returns doc_id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts with one added), ``score`` (by the mixing model)
    and ``bits_per_byte``. The contexts of a training text are those of the other texts and of its own
    copies, so a text that occurs twice stands out. A null text is an empty one: just its end; repeated rows
    get equal scores. Without training rows the scores come from the smoothing alone.
    """
    buckets = bucket_count(docs)
    counts = stored(word_counts(docs.where(learn), buckets), "word_counts")
    tokens, distinct = (n or 0 for n in counts.agg(F.sum("tokens"), F.sum("distinct")).first())
    corpus = docs.sparkSession.sparkContext.broadcast(_corpus(counts, tokens, distinct))
    keyed = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")).withColumn(
        "row_key", F.xxhash64(F.coalesce("text", F.lit("")), "learn"))
    sent = keyed.select("text", "learn", "row_key").mapInArrow(
        _followers(corpus, buckets),
        "bucket long, counts binary, rows binary, learnt binary, last binary, before binary, codes binary")
    scored = (sent.groupBy("bucket").cogroup(counts.select("bucket", "words", "times").groupBy("bucket"))
              .applyInArrow(_score_bucket(corpus, buckets),
                            "bucket long, rows binary, tokens binary, known binary, logs binary, scores binary")
              .groupBy("bucket").applyInArrow(_gather, "at_row long, n_tokens long, n_known long, logs double, scores double"))
    score = F.col("logs") + F.col("scores")
    return (keyed.select("doc_id", "row_key", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
            .join(scored, F.col("row_key") == F.col("at_row"), "left")
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("logs") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
                    score.alias("score"),
                    (-score * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte")))
