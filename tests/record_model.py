"""Avro binary encoding of one flat record at a time, to check the library's codec against.

A record is its fields in schema order, each encoded by type. Integers (and the byte length before a
string) are zig-zag variable-length integers; a double is 8 bytes little-endian.
"""

from __future__ import annotations

import struct

_MAX_VARINT_BYTES = 10


class BodyError(ValueError):
    """The bytes are not exactly one record of the schema."""


def write_long(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while z >= 0x80:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def read_long(buf: bytes, pos: int) -> tuple[int, int]:
    z, shift = 0, 0
    for i in range(_MAX_VARINT_BYTES):
        if pos >= len(buf):
            raise BodyError("truncated integer")
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << shift
        if not b & 0x80:
            return (z >> 1) ^ -(z & 1), pos
        shift += 7
    raise BodyError("integer longer than 10 bytes")


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = read_long(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise BodyError("bad string length")
    try:
        return buf[pos:pos + n].decode("utf-8"), pos + n
    except UnicodeDecodeError as exc:
        raise BodyError("string is not UTF-8") from exc


def _fixed(buf: bytes, pos: int, n: int) -> tuple[bytes, int]:
    if pos + n > len(buf):
        raise BodyError("truncated value")
    return buf[pos:pos + n], pos + n


def decode(body: bytes, types: list[str]) -> list:
    """Values of one record whose fields have ``types``; the body must end exactly
    after the last field."""
    pos, values = 0, []
    for t in types:
        if t == "string":
            v, pos = _read_string(body, pos)
        elif t in ("long", "int"):
            v, pos = read_long(body, pos)
            if t == "int" and not -(1 << 31) <= v < (1 << 31):
                raise BodyError("int out of range")
        elif t == "double":
            raw, pos = _fixed(body, pos, 8)
            v = struct.unpack("<d", raw)[0]
        elif t == "float":
            raw, pos = _fixed(body, pos, 4)
            v = struct.unpack("<f", raw)[0]
        elif t == "boolean":
            raw, pos = _fixed(body, pos, 1)
            if raw[0] > 1:
                raise BodyError("bad boolean")
            v = raw[0] == 1
        else:
            raise BodyError(f"unsupported type {t}")
        values.append(v)
    if pos != len(body):
        raise BodyError("bytes left after the record")
    return values


def encode(values: list, types: list[str]) -> bytes:
    """The Avro binary body of one record."""
    out = bytearray()
    for v, t in zip(values, types):
        if t == "string":
            data = str(v).encode("utf-8")
            out += write_long(len(data)) + data
        elif t in ("long", "int"):
            out += write_long(int(v))
        elif t == "double":
            out += struct.pack("<d", float(v))
        elif t == "float":
            out += struct.pack("<f", float(v))
        elif t == "boolean":
            out.append(1 if v else 0)
        else:
            raise ValueError(f"unsupported type {t}")
    return bytes(out)
