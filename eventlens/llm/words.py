"""Words of whole texts as NumPy arrays.

A word is a maximal run of bytes other than space and the control characters tab to
carriage return. None of these bytes occurs inside a multi-byte UTF-8 character, so the
work is exact on the encoded bytes. Texts are handled in slices of about a megabyte, which
bounds the memory of a task; one longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 15
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
#: All of ASCII but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``factor`` modulo 2**64."""
    if factor not in _powers or len(_powers[factor]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _powers[factor] = np.multiply.accumulate(steps)
    return _powers[factor][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]`` that depends on the order of its items."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_FACTOR, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values))[starts])


@dataclass
class Words:
    """The words of some texts, in order. Text ``i`` has words ``first[i]:first[i + 1]``."""

    data: np.ndarray    # the texts' bytes, joined
    offsets: np.ndarray  # where each text starts in ``data``
    starts: np.ndarray   # of each word in ``data``
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """64-bit hash of each word; ``lower`` reads A-Z as a-z."""
        return _range_hashes((_LOWER_VALUES if lower else _BYTE_VALUES)[self.data],
                             self.starts, self.ends)

    def windows(self, hashes: np.ndarray, width: int,
                short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``width`` words within one text, and the runs of each text.

        A text of fewer words has none or, with ``short``, its whole sequence as one run.
        """
        runs = np.maximum(self.counts - width + 1, (self.counts > 0) if short else 0)
        at = positions(runs) + np.repeat(self.first[:-1], runs)
        return _range_hashes(hashes, at, at + np.repeat(np.minimum(self.counts, width), runs)), runs


def positions(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def find_words(texts: pa.Array, separator: np.ndarray = SEPARATOR) -> Words:
    """Words of ``texts``: runs of bytes that ``separator`` does not mark. A null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separator[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    stops = begins.copy()
    np.logical_and(inside[:-1], ~inside[1:], out=stops)
    # Two texts that meet without white space still hold separate words.
    meets = offsets[(offsets > 0) & (offsets < len(data))]
    meets = meets[inside[meets] & inside[meets + 1]]
    begins[meets] = stops[meets] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about :data:`SLICE_BYTES` of text each."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        end = min(end, start + SLICE_TEXTS)
        yield batch.slice(start, end - start)
        start = end
