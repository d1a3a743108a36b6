"""Predicting words bit by bit, with logistic mixing of hashed contexts.

A word's code is the upper bits of its hash, so every word has one, however large the vocabulary. Each
bit is predicted three times: by the share of all words that follow it in the tree of codes, by what came
after the last word, and by what came after the last two. A mixer adds up the log-odds, with weights that a
gate picks by how much both contexts have seen, and refines the weights every ``STEP`` words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

STEP = 256              # words between two refinements of the weights
RATE = 0.2
PRIOR = 0.5             # weight of a shorter context's prediction beside one observation of a longer one
SEEN = (1, 2, 8)        # observations at which a context's gate changes
GATES = (len(SEEN) + 1) ** 2
OPENING = (0.1, 0.3, 0.6)  # weights before anything is learnt, from the shortest context to the longest
CHUNK = 1 << 16         # words that are scored together, more if one word has more followers


@dataclass
class CodeTree:
    """The codes of all words: ``masses`` has the weight of the words behind each code."""

    depth: int
    masses: np.ndarray

    def __post_init__(self) -> None:
        level, odds = self.masses.astype(np.float64), np.zeros(1 << self.depth, np.float32)
        for bits in reversed(range(self.depth)):
            odds[1 << bits:2 << bits] = np.log(level[1::2] / level[::2])
            level = level[::2] + level[1::2]
        self.odds = odds        # log-odds of a 1 at each inner node; node n has the children 2n and 2n + 1
        self.shares = np.log10(self.masses)


def code_of(hashes: np.ndarray, depth: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - depth)).astype(np.int64)


def _followers(context: np.ndarray, codes: np.ndarray, times: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """How many training words follow in the same context with the same first 0, 1, ... ``depth`` bits."""
    keys = context << np.uint64(depth) | codes.astype(np.uint64)
    order = np.argsort(keys)
    keys, times = keys[order], times[order].astype(np.float32)
    differ = keys[1:] ^ keys[:-1]
    for level in range(depth + 1):
        # Words of one context and node lie side by side.
        starts = np.append(0, np.flatnonzero(differ >= np.uint64(1 << (depth - level))) + 1)
        found = np.empty(len(keys), np.float32)
        found[order] = np.repeat(np.add.reduceat(times, starts), np.diff(np.append(starts, len(keys))))
        yield found


def predictions(tree: CodeTree, codes: np.ndarray, last: np.ndarray, before: np.ndarray,
                times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every bit and word: the log-odds that each context gives to the bit that comes, and the gate.

    ``last`` is sorted and ``before`` has at most 24 bits. ``times`` says how often the word's text is in the
    training set; a training text is predicted from the others and from its own copies, never from itself.
    """
    own, prior = np.minimum(times, 1).astype(np.float32), np.float32(PRIOR)
    odds = np.empty((3, tree.depth, len(codes)), np.float32)
    gates = np.zeros((tree.depth, len(codes)), np.int8)
    group = np.cumsum(np.append(False, last[1:] != last[:-1])).astype(np.uint64)
    followers = [_followers(c, codes, times, tree.depth) for c in (group, group << np.uint64(24) | before)]
    at_node = [next(f) for f in followers]
    for level in range(tree.depth):
        bit = codes >> (tree.depth - level - 1) & 1
        odds[0, level] = tree.odds[(codes >> (tree.depth - level)) + (1 << level)] * (2 * bit - 1)
        right = 1 / (1 + np.exp(-odds[0, level]))
        wrong = 1 - right
        for i, follower in enumerate(followers):
            behind = next(follower)  # those with this bit too
            seen = at_node[i] - own
            right = (behind - own + prior * right) / (seen + prior)
            wrong = (at_node[i] - behind + prior * wrong) / (seen + prior)
            odds[i + 1, level] = np.log(np.maximum(right, 1e-7) / np.maximum(wrong, 1e-7))
            gates[level] *= len(SEEN) + 1
            for least in SEEN:
                gates[level] += seen >= least
            at_node[i] = behind
    return odds, gates


def opening_weights() -> np.ndarray:
    return np.repeat(np.array(OPENING, np.float32)[:, None], GATES, axis=1)


def mixed(odds: np.ndarray, gates: np.ndarray, weights: np.ndarray, words: np.ndarray | None = None) -> np.ndarray:
    """Log10 probability of each word's code, or of those at ``words``; refines ``weights`` on the way."""
    out = np.empty(gates.shape[1] if words is None else len(words))
    for start in range(0, len(out), STEP):
        step = slice(start, start + STEP)
        some = step if words is None else words[step]
        inputs, gate = odds[:, :, some].reshape(len(odds), -1), gates[:, some].ravel()
        chance = 1 / (1 + np.exp(-np.clip(sum(w[gate] * x for w, x in zip(weights, inputs)), -15, 15)))
        out[step] = np.log10(chance.reshape(len(gates), -1).astype(np.float32)).sum(axis=0, dtype=np.float64)
        share = RATE / (np.bincount(gate, minlength=GATES) + 100)
        for i, values in enumerate(inputs):
            weights[i] += share * np.bincount(gate, (1 - chance) * values, GATES)
    return out


def code_scores(tree: CodeTree, codes: np.ndarray, last: np.ndarray, before: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log10 probability of the code of each word. The words come sorted by ``last``, the word before them,
    and hold all that followed it. Small integers will do: only the words of a chunk are widened."""
    out, weights = np.zeros(len(codes)), None
    ends = np.append(np.flatnonzero(last[1:] != last[:-1]) + 1, len(last))
    start = 0
    while start < len(codes):
        end = max(ends[np.searchsorted(ends, start, side="right")],
                  ends[np.searchsorted(ends, start + CHUNK, side="right") - 1])
        part = slice(start, end)
        known = predictions(tree, codes[part].astype(np.int64), last[part], before[part].astype(np.uint64), times[part])
        if weights is None:  # the first words are read twice: to learn the weights from training texts, and to score
            weights = opening_weights()
            mixed(*known, weights, np.flatnonzero(times[part] > 0))
        out[part] = mixed(*known, weights)
        del known  # before the next chunk's are made
        start = end
    return out
