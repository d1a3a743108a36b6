"""Shuffling very many small values as few compact rows.

Comparing every word sequence of a corpus needs all equal hashes in one place. As one row
each they would cost several times the text in shuffle files, so a task packs the values
that go to the same bucket into one row: who owns them, how many each owner has, and the
values as plain bytes. Buckets are ranges of the hash, and their number follows the size
of the corpus, so that one bucket always fits a task's memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 12 << 20   # of text, on average, whose values meet in one bucket
FLUSH_VALUES = 2_000_000  # values a task holds before it writes them out
LEAST_BUCKETS = 64


def bucket_count(docs: DataFrame, column: str = "text") -> int:
    """Buckets for values taken from every word of ``column``."""
    size = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))


def buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash: equal ranges of its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def narrow(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bytes of each 64-bit value, as rows of bytes."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])


def widen(data: bytes, width: int) -> np.ndarray:
    """The reverse of :func:`narrow`."""
    rows = np.frombuffer(data, np.uint8).reshape(-1, width)
    out = np.zeros((len(rows), 8), np.uint8)
    out[:, :width] = rows
    return out.view("<u8").ravel()


def binaries(cuts: np.ndarray, data: np.ndarray) -> pa.Array:
    """Binary values that split the rows of ``data`` at ``cuts``."""
    width = data.itemsize * (data.shape[1] if data.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def pack(bucket: np.ndarray, owner: np.ndarray, fields: dict[str, np.ndarray],
         about: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket from parallel arrays with an item per value.

    ``owner`` numbers the owners; ``fields`` go along value by value, ``about`` holds an item
    per owner number and goes along once per bucket and owner. The column ``counts`` has the
    number of values of each owner.
    """
    order = np.argsort(bucket.astype(np.uint16) if len(bucket) and bucket.max() < 1 << 16 else bucket,
                       kind="stable")
    bucket, owner = bucket[order], owner[order]
    new = np.ones(len(bucket) + 1, bool)
    new[1:-1] = bucket[1:] != bucket[:-1]
    run = new.copy()
    run[1:-1] |= owner[1:] != owner[:-1]
    cuts, runs = np.flatnonzero(new), np.flatnonzero(run)
    run_cuts = np.searchsorted(runs, cuts)
    columns = {"bucket": pa.array(bucket[cuts[:-1]].astype(np.int64)),
               "counts": binaries(run_cuts, np.diff(runs).astype(np.uint32))}
    columns |= {k: binaries(run_cuts, v[owner[runs[:-1]]]) for k, v in about.items()}
    columns |= {k: binaries(cuts, v[order]) for k, v in fields.items()}
    return pa.RecordBatch.from_pydict(columns)


def joined(table: pa.Table, column: str) -> bytes:
    """The bytes of a binary column, one row after the other."""
    return b"".join(table.column(column).to_pylist())
