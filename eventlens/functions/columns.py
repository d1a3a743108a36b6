"""Column expressions shared by the operators. All are Spark built-ins (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the alert text the fraud job writes as the value of each alert record.
ALERT_PREFIX = "FRAUD_ALERT - Failed Attempts: "

MS_PER_DAY = 86_400_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_is(c: str | Column, value: str) -> Column:
    """Exact text comparison; null never matches (the result is false, not null)."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def is_failed(c: str | Column = "login_status") -> Column:
    """A login failed when its status is exactly ``FAILED``: case and spaces matter."""
    return status_is(c, "FAILED")


def alert_text(count: str | Column) -> Column:
    """The alert value: the fixed prefix followed by the count in decimal."""
    return F.concat(F.lit(ALERT_PREFIX), col(count).cast("string"))


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(col(ts))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(col(ts)) / MS_PER_DAY).cast("int"))


def tumbling_window(ts: str | Column, size: str) -> Column:
    """Epoch-aligned, half-open tumbling window struct ``<start, end>`` of a timestamp."""
    return F.window(col(ts), size)


def hopping_window(ts: str | Column, size: str, advance: str) -> Column:
    """Epoch-aligned hopping windows; each row falls in ``size / advance`` windows."""
    return F.window(col(ts), size, advance)


def uuid_text(*parts: str | Column) -> Column:
    """A UUID-shaped id derived from the parts by MD5, so replays give the same id."""
    h = F.md5(F.concat_ws("\u0001", *[col(p).cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def unit_draw(*parts: str | Column) -> Column:
    """A reproducible uniform draw in [0, 1) from the parts (hash-based, per row)."""
    h = F.xxhash64(*[col(p) for p in parts])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def int_draw(n: int, *parts: str | Column) -> Column:
    """A reproducible uniform integer in [0, n) from the parts."""
    return F.pmod(F.xxhash64(*[col(p) for p in parts]), F.lit(n)).cast("long")


def utf8_text(b: str | Column) -> Column:
    """Bytes as UTF-8 text; each maximal invalid subsequence becomes U+FFFD."""
    return F.make_valid_utf8(col(b).cast("string"))


def utf8_valid(b: str | Column) -> Column:
    """True when the bytes are valid UTF-8, null for null bytes."""
    return F.is_valid_utf8(col(b).cast("string"))


def big_endian_uint(b: str | Column, pos: int, length: int) -> Column:
    """Unsigned big-endian integer of ``length`` bytes at 1-based ``pos``."""
    return F.conv(F.hex(F.substring(col(b), pos, length)), 16, 10).cast("long")
