"""Avro binary encoding of flat records (string, long, int, double, float, boolean), by column.

Records of one schema are read and written together: the first field of all of them, then the next.
A record is its fields in schema order. Integers, and the byte length before a string, are zig-zag
variable-length integers; a double is 8 bytes and a float 4 bytes, little-endian.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_INTEGER_BYTES = 10
FLOATS = {"double": np.dtype("<f8"), "float": np.dtype("<f4")}
TEXT = pa.large_string()


def _parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes behind a text or binary array, and the bounds of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8) if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of the stretches that begin at ``starts``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    bounds = np.append(0, np.cumsum(lengths)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def _not_text(values: pa.Array) -> np.ndarray:
    """Which values are not UTF-8; a stretch without any is checked at once."""
    try:
        values.cast(TEXT)
        return np.zeros(len(values), bool)
    except pa.ArrowInvalid:
        half = len(values) // 2
        return np.append(_not_text(values[:half]), _not_text(values[half:])) if half else np.ones(1, bool)


class _Reader:
    """A position in each of many records; ``ok`` is false where a record broke off."""

    def __init__(self, bodies: pa.Array):
        self.data, bounds = _parts(bodies)
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.ok = np.ones(len(bodies), bool)

    def take(self, lengths: np.ndarray) -> np.ndarray:
        """The next bytes of each record, one after the other; ``lengths`` is 0 where not ok."""
        found = self.data[_spread(self.at, lengths)]
        self.at += lengths
        return found

    def integers(self) -> np.ndarray:
        total, more = np.zeros(len(self.at), np.uint64), self.ok.copy()
        for i in range(MAX_INTEGER_BYTES):
            self.ok &= ~more | (self.at < self.end)
            more &= self.ok
            if not more.any():
                break
            byte = self.take(more.astype(np.int64))
            total[more] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * i)
            more[more] = byte >= 0x80
        self.ok &= ~more
        return (total >> np.uint64(1)).view(np.int64) ^ -(total & np.uint64(1)).view(np.int64)

    def fixed(self, kind: np.dtype) -> np.ndarray:
        self.ok &= self.end - self.at >= kind.itemsize
        out = np.zeros(len(self.at), kind)
        out[self.ok] = self.take(self.ok * kind.itemsize).view(kind)
        return out

    def texts(self) -> pa.Array:
        lengths = self.integers()
        self.ok &= (lengths >= 0) & (lengths <= self.end - self.at)
        lengths = np.where(self.ok, lengths, 0)
        values = _binary(self.take(lengths), lengths)
        bad = _not_text(values)
        if bad.any():
            self.ok &= ~bad
            values = pc.if_else(pa.array(bad), pa.scalar(b"", pa.large_binary()), values)
        return values.cast(TEXT)

    def field(self, kind: str) -> pa.Array:
        if kind == "string":
            return self.texts()
        if kind in FLOATS:
            return pa.array(self.fixed(FLOATS[kind]))
        if kind == "boolean":
            values = self.fixed(np.dtype(np.uint8))
            self.ok &= values <= 1
            return pa.array(values == 1)
        values = self.integers()
        if kind == "int":
            self.ok &= values == values.astype(np.int32)
        elif kind != "long":
            self.ok[:] = False  # a type that flat records don't have
        return pa.array(values)


def decode(bodies: pa.Array, types: list[str]) -> tuple[list[pa.Array], np.ndarray]:
    """The fields of each body as columns, and which bodies are exactly one record of ``types``.

    The values of the other bodies mean nothing."""
    reader = _Reader(bodies)
    columns = [reader.field(kind) for kind in types]
    return columns, reader.ok & (reader.at == reader.end)


def _write_integers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    shifts = np.arange(MAX_INTEGER_BYTES, dtype=np.uint64) * np.uint64(7)
    lengths = 1 + sum((zigzag >> s > 0).astype(np.int64) for s in shifts[1:])
    place = np.arange(MAX_INTEGER_BYTES)
    groups = (zigzag[:, None] >> shifts & np.uint64(0x7F)).astype(np.uint8)
    groups |= np.where(place < lengths[:, None] - 1, 0x80, 0).astype(np.uint8)
    return groups[place < lengths[:, None]], lengths


def _write_field(values: pa.Array, kind: str) -> list[tuple[np.ndarray, np.ndarray]]:
    if kind == "string":
        data, bounds = _parts(values.cast(TEXT))
        lengths = np.diff(bounds)
        return [_write_integers(lengths), (data[bounds[0]:bounds[-1]], lengths)]
    if kind in ("long", "int"):
        return [_write_integers(values.cast(pa.int64()).to_numpy(zero_copy_only=False))]
    dtype = FLOATS.get(kind, np.dtype(np.uint8))
    if kind not in FLOATS and kind != "boolean":
        raise ValueError(f"unsupported type {kind}")
    fixed = values.to_numpy(zero_copy_only=False).astype(dtype)
    return [(fixed.view(np.uint8), np.full(len(fixed), dtype.itemsize))]


def encode(columns: list[pa.Array], types: list[str]) -> pa.Array:
    """The body of each record whose fields are ``columns``, which hold no nulls."""
    pieces = [piece for values, kind in zip(columns, types) for piece in _write_field(values, kind)]
    lengths = sum(n for _, n in pieces)
    out, at = np.empty(int(lengths.sum()), np.uint8), np.cumsum(lengths) - lengths
    for data, n in pieces:
        out[_spread(at, n)] = data
        at = at + n
    return _binary(out, lengths).cast(pa.binary())


def _json_values(values: pa.Array) -> pa.Array:
    if values.type == TEXT:
        values = pc.replace_substring(pc.replace_substring(values, "\\", "\\\\"), '"', '\\"')
        if pc.any(pc.match_substring_regex(values, r"[\x00-\x1f]")).as_py():
            for code in range(0x20):
                values = pc.replace_substring(values, chr(code), f"\\u{code:04x}")
        quote = pa.scalar('"', TEXT)
        return pc.binary_join_element_wise(quote, values, quote, pa.scalar("", TEXT))
    if pa.types.is_floating(values.type):
        return pc.if_else(pc.is_finite(values), values.cast(TEXT), pa.scalar("null", TEXT))
    return values.cast(TEXT)


def to_json(names: list[str], columns: list[pa.Array]) -> pa.Array:
    """Records as JSON objects; non-finite numbers, which JSON cannot hold, become null."""
    parts = []
    for name, values in zip(names, columns):
        opening = ("," if parts else "{") + json.dumps(name, ensure_ascii=False) + ":"
        parts += [pa.scalar(opening, TEXT), _json_values(values)]
    return pc.binary_join_element_wise(*parts, pa.scalar("}", TEXT), pa.scalar("", TEXT))
