"""The predictions of word codes against counts made one word at a time."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from eventlens.llm.bit_mixing import GATES, PRIOR, CodeTree, code_scores, mixed, opening_weights, predictions

DEPTH = 4


@pytest.fixture(scope="module")
def words():
    """Random words, made up for the test: (last, before, code, times their text is in the training set)."""
    rng = random.Random(5)
    return sorted((rng.randrange(6), rng.randrange(3), rng.randrange(1 << DEPTH) & rng.randrange(1 << DEPTH), rng.choice((0, 1, 1, 3)))
                  for _ in range(600))


def _arrays(words):
    last, before, codes, times = map(np.array, zip(*words))
    return codes, last.astype(np.uint64), before.astype(np.uint64), times


def test_predictions_match_plain_counts(words):
    masses = np.arange(1, (1 << DEPTH) + 1)
    odds, _ = predictions(CodeTree(DEPTH, masses), *_arrays(words))
    for n, (last, before, code, times) in enumerate(words):
        for level in range(DEPTH):
            after = lambda rows, bits: [r for r in rows if r[2] >> (DEPTH - bits) == code >> (DEPTH - bits)]
            mass = lambda bits: sum(int(m) for c, m in enumerate(masses) if c >> (DEPTH - bits) == code >> (DEPTH - bits))
            chance = mass(level + 1) / mass(level)
            expected = [chance]
            for same in ([w for w in words if w[0] == last], [w for w in words if w[:2] == (last, before)]):
                seen, right = (sum(w[3] for w in after(same, bits)) - min(times, 1) for bits in (level, level + 1))
                chance = (right + PRIOR * chance) / (seen + PRIOR)
                expected.append(chance)
            for found, chance in zip(odds[:, level, n], expected):
                assert 1 / (1 + math.exp(-found)) == pytest.approx(chance, abs=1e-4)


def test_both_values_of_a_bit_share_one_chance():
    odds = np.random.default_rng(1).normal(size=(3, 1, 200)).astype(np.float32)
    gates = np.arange(200, dtype=np.int8)[None] % GATES
    one, zero = (10 ** mixed(x, gates, opening_weights())[:100] for x in (odds, -odds))
    assert one + zero == pytest.approx(np.ones(100), abs=1e-5)


def test_scores_are_refined_and_stable(words):
    tree, arrays = CodeTree(DEPTH, np.ones(1 << DEPTH, np.int64)), _arrays(words)
    scores = code_scores(tree, *arrays)
    assert np.array_equal(scores, code_scores(tree, *arrays))
    assert scores.mean() > -DEPTH * math.log10(2)  # better than equal chances
    assert len(code_scores(tree, *(a[:0] for a in arrays))) == 0
