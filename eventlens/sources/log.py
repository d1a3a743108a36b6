"""The message log: keys and values as bytes, framed records, text views.

A framed value is one zero byte, a 4-byte big-endian schema id, then the record body in
Avro binary encoding under that schema. The header is read with SQL expressions and brings
each message the layout of its schema by a join; the body codec (:mod:`eventlens.sources.avro`)
works on Arrow batches, field by field for all records of a schema together.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.columns import big_endian_uint, utf8_text, utf8_valid
from eventlens.schemas import AVRO_TYPES
from eventlens.sources import avro

# The codec module travels with the UDFs that use it, so executors need no install.
cloudpickle.register_pickle_by_value(avro)

VALUE_SUFFIX = "-value"

DECODED = T.StructType([T.StructField("record", T.StringType()),
                        T.StructField("ok", T.BooleanType())])


def header_ok(value: str | Column = "value") -> Column:
    """True when the value has at least 5 bytes and a zero first byte."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce((F.octet_length(v) >= 5) & (F.hex(F.substring(v, 1, 1)) == "00"),
                      F.lit(False))


def header_schema_id(value: str | Column = "value") -> Column:
    """The schema id of a framed value (bytes 2-5, big-endian, signed 32-bit), null
    without a valid header."""
    v = F.col(value) if isinstance(value, str) else value
    raw = big_endian_uint(v, 2, 4)
    signed = F.when(raw >= F.lit(1 << 31), raw - F.lit(1 << 32)).otherwise(raw)
    return F.when(header_ok(v), signed.cast("int"))


def registry(schema_fields: DataFrame) -> DataFrame:
    """One row per registered schema: ``schema_id, subject, version``."""
    return schema_fields.select("schema_id", "subject", "version").distinct()


def layouts(schema_fields: DataFrame) -> DataFrame:
    """One row per registered schema: ``_sid, subject, version`` and ``layout``, the names and
    types of its fields in order as JSON text."""
    fields = F.sort_array(F.collect_set(F.struct("position", "name", "type")))
    return schema_fields.groupBy(F.col("schema_id").alias("_sid")).agg(
        F.max("subject").alias("subject"), F.max("version").alias("version"),
        F.to_json(F.transform(fields, lambda f: F.array(f["name"], f["type"]))).alias("layout"))


def topic_types(schema_fields: DataFrame) -> dict[str, T.StructType]:
    """Per topic with registered record schemas: every field that any version has, typed as in
    the latest version that has it."""
    last = F.max(F.struct("version", "position", "type")).alias("last")
    fields = (schema_fields.where(F.col("subject").endswith(VALUE_SUFFIX)).groupBy("subject", "name").agg(last)
              .orderBy("subject", "last.position", "name"))
    types: dict[str, T.StructType] = {}
    for r in fields.collect():
        topic = types.setdefault(r["subject"].removesuffix(VALUE_SUFFIX), T.StructType())
        topic.add(r["name"], AVRO_TYPES.get(r["last"]["type"], T.StringType()))
    return types


def _decode_bodies(layout: pa.Array, body: pa.Array) -> pa.Array:
    """Each body as a JSON object of field values when it is exactly one record of its layout."""
    body = pc.fill_null(body, b"")
    records, oks, places = [pa.array([None], pa.string())], [np.zeros(1, bool)], [np.zeros(1, np.int64)]
    for text in pc.unique(layout).drop_null():
        place = np.flatnonzero(pc.fill_null(pc.equal(layout, text), False).to_numpy(zero_copy_only=False))
        names, types = zip(*json.loads(text.as_py()))
        columns, ok = avro.decode(body.take(pa.array(place)), types)
        records.append(avro.to_json(names, columns).cast(pa.string()))
        oks.append(ok)
        places.append(place + 1)
    order = np.zeros(len(layout) + 1, np.int64)  # rows without a layout take the first value
    order[np.concatenate(places)] = np.arange(sum(map(len, places)))
    return pa.StructArray.from_arrays([pa.concat_arrays(records).take(pa.array(order[1:])),
                                       pa.array(np.concatenate(oks)[order[1:]])], ["record", "ok"])


def decode_records(log: DataFrame, schema_fields: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every message by its schema id.

    Output: ``topic, partition, offset, timestamp, key`` (UTF-8 text, invalid bytes
    replaced), ``schema_id, subject, version, record`` (JSON object, null when
    unreadable), ``error`` (null, ``null_value``, ``bad_magic``, ``unknown_schema`` or
    ``bad_body``) and ``raw`` (the value bytes of unreadable messages), and the columns ``keep``
    of the log.
    """
    def decode(layout: pa.Array, body: pa.Array) -> pa.Array:
        return _decode_bodies(layout, body)

    # Marked non-deterministic only so the optimizer evaluates it once per row instead
    # of copying the call into every expression that reads its result.
    decoder = F.arrow_udf(decode, DECODED).asNondeterministic()
    framed = log.withColumn("schema_id", header_schema_id("value"))
    joined = framed.join(layouts(schema_fields), F.col("schema_id") == F.col("_sid"), "left")
    decoded = joined.withColumn("_d", decoder(F.col("layout"), F.expr("substring(value, 6)")))
    error = (F.when(F.col("value").isNull(), F.lit("null_value"))
             .when(~header_ok("value"), F.lit("bad_magic"))
             .when(F.col("_sid").isNull(), F.lit("unknown_schema"))
             .when(~F.col("_d.ok"), F.lit("bad_body")))
    return (decoded.withColumn("error", error)
            .select("topic", "partition", "offset", "timestamp", utf8_text("key").alias("key"),
                    "schema_id", "subject", "version",
                    F.when(F.col("error").isNull(), F.col("_d.record")).alias("record"),
                    "error", F.when(F.col("error").isNotNull(), F.col("value")).alias("raw"), *keep))


def frame(schema_id: int, body: Column) -> Column:
    """Prefix a body with the zero byte and the 4-byte big-endian schema id."""
    header = bytes([0]) + int(schema_id).to_bytes(4, "big", signed=True)
    return F.concat(F.lit(bytearray(header)), body)


def _encode_batches(names: list[str], types: list[str]):
    def encode_batches(batches):
        for batch in batches:
            fields = batch.select(names)
            whole = np.all([pc.is_valid(c).to_numpy(zero_copy_only=False) for c in fields.columns], axis=0)
            bodies = avro.encode(fields.filter(pa.array(whole)).columns, types)
            place = pa.array(np.cumsum(whole) - 1, mask=~whole)
            yield pa.RecordBatch.from_arrays([*batch.columns, bodies.take(place)],
                                             names=[*batch.schema.names, "_body"])
    return encode_batches


def encode_records(df: DataFrame, names: list[str], types: list[str], schema_id: int,
                   key: str | None) -> DataFrame:
    """Add ``key`` (UTF-8 bytes of the key column), ``value`` (the framed Avro body of
    the named fields) and ``error``: a row with a null field is not encoded and its
    error names the first null field in schema order.

    The body is built per Arrow batch (``mapInArrow``), so integers keep full precision
    and nulls stay nulls on the way into Python.
    """
    first_null = F.coalesce(*[F.when(F.col(n).isNull(), F.lit(f"missing:{n}")) for n in names])
    key_col = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    staged = df.withColumn("key", key_col).withColumn("error", first_null)
    schema = T.StructType([*staged.schema.fields, T.StructField("_body", T.BinaryType())])
    encoded = staged.mapInArrow(_encode_batches(names, types), schema)
    return (encoded.withColumn("value", F.when(F.col("error").isNull(),
                                               frame(schema_id, F.col("_body"))))
            .drop("_body"))


def text_view(log: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text with validity flags."""
    return log.select("topic", "partition", "offset",
                      utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"),
                      utf8_valid("key").alias("key_valid"), utf8_valid("value").alias("value_valid"))


def subject_of(topic: str) -> str:
    """The value subject a topic's records are registered under."""
    return f"{topic}{VALUE_SUFFIX}"


def typed_records(decoded: DataFrame, topic: str, fields: T.StructType) -> DataFrame:
    """Readable records of one topic as typed columns (fields a version lacks are null)."""
    readable = decoded.where((F.col("topic") == topic) & F.col("error").isNull())
    return readable.select("partition", "offset", "timestamp", "key", "schema_id", "version",
                           F.from_json("record", fields).alias("_r")).select(
        "partition", "offset", "timestamp", "key", "schema_id", "version", "_r.*")
