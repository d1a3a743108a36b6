"""Language identification by the nearest centroid.

A text becomes a vector of hashed byte trigrams (letters in lower case, everything that is not
a letter read as a space), weighted by TF-IDF and scaled to length one. Each language has several
centroids from spherical k-means, because text of one language comes in several kinds. The
nearest centroid by cosine names the language; a text far from every centroid is rejected. Longer
texts come closer to their centroid, so what counts as far depends on the usual cosine of labelled
texts with as many different trigrams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.stored import stored
from eventlens.llm.words import slices

DIMENSIONS = 2048
CENTROIDS = 4           # per language
SAMPLE = 300            # labelled texts per language that the centroids are fitted on, at most
#: A text is rejected below this share of the usual cosine: the first for texts of few different
#: trigrams, which vary more. Of longer texts, random letters and foreign scripts stay below 0.35 and
#: known languages above 0.6, however repetitive.
LEAST_SHARES = (0.3, 0.45)
FEW_TRIGRAMS = 100
LENGTHS = [20 << i for i in range(10)]  # characters that labelled texts are cut to for the usual cosines
LEAST_TRIGRAMS = 20     # a shorter text says too little to be rejected for its distance
TEXTS_AT_ONCE = 256

_FOLDED = np.full(256, 0x20, np.uint8)
for _first, _last in (("a", "z"), ("A", "Z")):
    _FOLDED[ord(_first):ord(_last) + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[0x80:] = np.arange(0x80, 0x100)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Hashed byte trigrams of each text: an array of texts by :data:`DIMENSIONS`."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if offsets[-1] - offsets[0] < 3:
        return out
    data = _FOLDED[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    # The second byte of a capital of Latin-1 lies 32 below that of its small letter.
    capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data[1:][capital] += 0x20
    wide = data.astype(np.uint32)
    hashed = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(21)
    hashed[(data[:-2] == 0x20) & (data[1:-1] == 0x20)] = DIMENSIONS  # runs of other characters
    for i, (start, end) in enumerate(zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0])):
        if end - start > 2:
            out[i] = np.bincount(hashed[start:end - 2], minlength=DIMENSIONS + 1)[:DIMENSIONS]
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; the first centres are each the vector farthest from those before."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([_unit(vectors[nearest == i].mean(axis=0, keepdims=True))
                             if (nearest == i).any() else centres[i:i + 1] for i in range(len(centres))])
    return centres.astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]    # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    usual: dict[str, np.ndarray]    # by language: different trigrams of labelled texts, and their cosines

    def shares(self, best: np.ndarray, cosines: np.ndarray, different: np.ndarray) -> np.ndarray:
        """Each cosine as a share of the usual one for a text of that language with as many different trigrams."""
        out = np.ones(len(best))
        for lang, (lengths, medians) in self.usual.items():
            of = np.isin(best, [i for i, x in enumerate(self.languages) if x == lang])
            out[of] = cosines[of] / np.interp(np.log(np.maximum(different[of], 1)), np.log(lengths), medians)
        return out

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest centroid of each text, the cosine, and how many trigrams and how many
        different ones it has."""
        counts = trigram_counts(texts)
        if not self.languages:
            return np.zeros(len(texts), np.int64), np.zeros(len(texts)), counts.sum(axis=1), (counts > 0).sum(axis=1)
        cosines = _weigh(counts, self.idf) @ self.centroids.T
        return (cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1).astype(np.float64),
                counts.sum(axis=1), (counts > 0).sum(axis=1))


def _few(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    for part in slices(batch, column):
        for start in range(0, len(part), TEXTS_AT_ONCE):
            yield part.slice(start, TEXTS_AT_ONCE)


def _inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """IDF of each trigram slot over all of ``texts``; every task sends one sum per slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(DIMENSIONS + 1, np.int64)  # the last one counts the texts
        for batch in batches:
            for part in _few(batch):
                found[:-1] += (trigram_counts(part.column("text")) > 0).sum(axis=0)
                found[-1] += len(part)
        yield pa.RecordBatch.from_pydict({"slot": np.arange(DIMENSIONS + 1), "found": found})

    found = np.zeros(DIMENSIONS + 1)
    for row in texts.select("text").mapInArrow(run, "slot long, found long").groupBy("slot").agg(F.sum("found")).collect():
        found[row[0]] = row[1]
    return (np.log((1 + found[-1]) / (1 + found[:-1])) + 1).astype(np.float32)


def _usual_cosines(sample: DataFrame, model: LanguageModel) -> dict[str, np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _few(batch):
                for length in LENGTHS:
                    some = part.filter(pc.greater_equal(pc.utf8_length(part.column("text")), length))
                    _, cosines, _, different = model.nearest(pc.utf8_slice_codeunits(some.column("text"), 0, length))
                    yield pa.RecordBatch.from_pydict({
                        "lang": some.column("lang"), "length": np.full(len(some), length),
                        "different": different.astype(np.float64), "cosine": cosines})

    rows = (sample.select("text", "lang").mapInArrow(run, "lang string, length long, different double, cosine double")
            .where("different > 0 and cosine > 0").groupBy("lang", "length")
            .agg(F.median("different").alias("different"), F.median("cosine").alias("cosine")).collect())
    return {lang: np.array(sorted((r["different"], r["cosine"]) for r in rows if r["lang"] == lang)).T
            for lang in {r["lang"] for r in rows}}


def fit_languages(labelled: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """Fit on ``labelled`` (text, lang).

    Document frequencies come from all texts, the centroids from up to ``sample`` different texts of
    each language, by text hash. Rows with a null text or language teach nothing. Only hashes are
    shuffled to choose the sample, and copies go before that.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    idf = _inverse_frequencies(labelled)
    keyed = labelled.withColumn("text_key", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("text_key")
    keys = (keyed.select("lang", "text_key").distinct().withColumn("n", F.row_number().over(order))
            .where(F.col("n") <= sample).drop("n"))
    chosen = stored(keyed.join(F.broadcast(keys), ["lang", "text_key"], "left_semi")
                    .groupBy("lang", "text_key").agg(F.min("text").alias("text")), "language_sample")

    def fit(table: pa.Table) -> pa.Table:
        vectors = np.vstack([_weigh(trigram_counts(chunk), idf) for chunk in table.column("text").chunks])
        centres = fit_centroids(vectors, centroids)
        return pa.table({"lang": [table.column("lang")[0].as_py()] * len(centres),
                         "centroid": [c.tolist() for c in centres]})

    rows = sorted(chosen.groupBy("lang").applyInArrow(fit, "lang string, centroid array<double>").collect())
    model = LanguageModel([r["lang"] for r in rows],
                          np.array([r["centroid"] for r in rows], np.float32).reshape(-1, DIMENSIONS), idf, {})
    model.usual = _usual_cosines(chosen, model)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str],
                       least_shares: tuple[float, float] = LEAST_SHARES) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred``, ``score`` (cosine) and ``rejected``.

    Null texts and texts without a letter are ``und``, with score 0, and rejected; so is every
    text if the model knows no language. Other texts get the language of the nearest centroid and
    are rejected if its cosine is below ``least_shares`` of what is usual for such texts of that language
    and they have enough letters to judge.
    """
    wanted = docs.select(*keep, F.col("text").alias("_text"),
                         F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    names = pa.array([*model.languages, "und"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _few(batch, "_text"):
                known = some.column("_letters").to_numpy(zero_copy_only=False) & bool(model.languages)
                best, score, trigrams, different = model.nearest(some.column("_text"))
                score = np.where(known, score, 0.0)
                least = np.where(different < FEW_TRIGRAMS, *least_shares)
                far = (model.shares(best, score, different) < least) & (trigrams >= LEAST_TRIGRAMS)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:len(keep)], names.take(pa.array(np.where(known, best, len(names) - 1))),
                     pa.array(score), pa.array(~known | far)],
                    names=[*keep, "lang_pred", "score", "rejected"])

    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return wanted.mapInArrow(run, schema)
