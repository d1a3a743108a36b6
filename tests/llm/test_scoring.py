"""The memory that scoring the words of one bucket takes."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from eventlens.llm import scoring
from eventlens.llm.bit_mixing import CodeTree
from eventlens.llm.packs import narrow, pack

WORDS = 2_000_000


def test_a_large_bucket_takes_little_memory():
    """Random words, made up for the test, of 5,000 texts."""
    rng = np.random.default_rng(1)
    last, texts = rng.integers(0, 20_000, WORDS).astype(np.uint64), np.sort(rng.integers(0, 5_000, WORDS))
    hashes = rng.integers(0, 1 << 16, (2, WORDS)).astype(np.uint64)
    sent = pa.Table.from_batches([pack(np.zeros(WORDS, np.int64), texts, {
        "last": narrow(last, 6), "before": narrow(hashes[0], 2), "codes": narrow(hashes[1] % np.uint64(16), 2)},
        {"rows": np.arange(5_000), "learnt": np.ones(5_000, np.int32)})])
    counted = pa.table({"words": [np.arange(20_000, dtype=np.uint64).tobytes()], "times": [np.ones(20_000, np.int64).tobytes()]})
    corpus = scoring.Corpus(CodeTree(4, np.ones(16, np.int64)), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    run = scoring._score_bucket(SimpleNamespace(value=corpus), 1)
    del last, texts, hashes
    tracemalloc.start()
    scored = run(sent, counted)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.frombuffer(scored.column("tokens")[0].as_py(), np.int32).sum() == WORDS
    assert peak < 60 * WORDS
