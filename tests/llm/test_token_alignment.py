"""Token alignment against a plain version that compares every two tokens of a text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from eventlens.llm.token_alignment import align_tokenizers, byte_level_tokenizer


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["the", "Straße", "unbelievable", "naïve", "x=1;", "12345", "aaaa", "don't", "\n\n", "  ", "日本語", "🙂", "\t", "<s>"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(30)]
    odd = [None, "", " ", "a", "<|endoftext|> is plain text", "two  spaces ", "▁", "a▁b", "nul\x00 inside", "ﬁ", "é"]
    return list(enumerate(texts + odd + texts[:3] + [" ".join(rng.choices(words, k=5000))])) + [(None, "no id"), (None, "no id")]


def _ends(pieces: list[bytes]) -> list[int]:
    return list(accumulate(map(len, pieces)))


def _expected(rows: list[tuple], files: tuple[str, str]) -> list[tuple]:
    first = tokenizers.Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    pieces = byte_level_tokenizer(files[0]).pieces
    found, held = [], Counter()
    for doc_id, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [pieces[i] for i in a]
        b_bytes = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            a = b = a_bytes = b_bytes = []
        a_ends, b_ends = _ends(a_bytes), _ends(b_bytes)
        links, low = [], 0
        for i, x in enumerate(a):
            start = a_ends[i - 1] if i else 0
            while low < len(b) and b_ends[low] <= start:
                low += 1
            j = low
            while j < len(b) and (b_ends[j - 1] if j else 0) < a_ends[i]:
                links.append((x, b[j]))
                j += 1
        groups, cuts = [], [0, *sorted(set(a_ends) & set(b_ends))]
        sides = [dict(zip(ends, ids)) for ends, ids in ((a_ends, a), (b_ends, b))]
        for begin, end in zip(cuts, cuts[1:]):
            groups.append("|".join(",".join(str(side[e]) for e in range(begin + 1, end + 1) if e in side) for side in sides))
        held.update(set(links))
        found.append((doc_id, len(a), len(b), groups, links))
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [(doc_id, a, b, len(groups), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for doc_id, a, b, groups, links in found]


def test_alignment_matches_a_plain_version(spark, files):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string").withColumn("same", F.lit("a clashing name"))
    got = align_tokenizers(docs.repartition(3), *files).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _expected(_rows(), files)))


def test_no_documents(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
