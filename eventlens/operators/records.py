"""Operators over the message log and its registered schemas.

Raw filters and counts work on the bytes; schema-aware operators decode records first
(:func:`eventlens.sources.log.decode_records`). Schema evolution resolves, per writer
schema, each reader field to a writer field (same name, else an alias) or to its
default; the resolution is computed as a small table and joined to the messages, so
every message is read with one set of column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import alert_text, tumbling_window
from eventlens.operators.windows import first_distinct
from eventlens.schemas import AVRO_TYPES
from eventlens.sources.log import encode_records, header_schema_id, registry
from eventlens.sources.tables import distinct_by

MESSAGE_KEY = ("topic", "partition", "offset")
NEEDLE = "FAILED"


def messages(log: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per message: rows sharing (topic, partition, offset) are copies."""
    return distinct_by(log, *MESSAGE_KEY, cols=cols)


def value_contains(needle: str = NEEDLE):
    """Condition: the value is not null and its bytes contain the UTF-8 bytes of
    ``needle`` anywhere (case-sensitive, whatever the value's format)."""
    return F.coalesce(F.contains(F.col("value"), F.lit(bytearray(needle.encode("utf-8")))),
                      F.lit(False))


def payload_contains(log: DataFrame, topic: str = "login-events",
                     needle: str = NEEDLE) -> DataFrame:
    """Messages of ``topic`` whose value bytes contain ``needle``."""
    kept = log.where((F.col("topic") == topic) & value_contains(needle))
    return messages(kept, cols=["key", "timestamp"]).select(
        "topic", "partition", "offset", "key", "timestamp")


def raw_fraud_alerts(log: DataFrame, topic: str = "login-events", size: str = "10 minutes",
                     threshold: int = 5, needle: str = NEEDLE) -> DataFrame:
    """The alert rule over raw messages: values containing ``needle``, grouped by the
    key bytes, counted in tumbling windows on the message timestamp."""
    kept = messages(log.where((F.col("topic") == topic) & value_contains(needle)
                              & F.col("key").isNotNull()), cols=["key", "timestamp"])
    counts = (kept.groupBy(F.col("key"), tumbling_window("timestamp", size).alias("w"))
              .agg(F.count(F.lit(1)).alias("failed_count"))
              .where(F.col("failed_count") > threshold))
    return counts.select("key", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "failed_count",
                         alert_text("failed_count").alias("alert"))


def schema_usage(log: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """Messages per topic and header schema id (null id: no valid header), with the
    subject and version of the id and the first and last timestamps."""
    counted = (messages(log.withColumn("schema_id", header_schema_id("value")), cols=["schema_id", "timestamp"])
               .groupBy("topic", "schema_id")
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.min("timestamp").alias("first_timestamp"),
                    F.max("timestamp").alias("last_timestamp")))
    reg = registry(schema_fields).withColumnRenamed("schema_id", "_sid")
    return (counted.join(reg, counted["schema_id"] == reg["_sid"], "left")
            .select("topic", "schema_id", "subject", "version", "messages", "first_timestamp",
                    "last_timestamp"))


def peek(decoded_first: DataFrame) -> DataFrame:
    """Number the first messages (already limited) 1..n in timestamp, partition, offset
    order; the window runs over those n rows only."""
    order = Window.orderBy("timestamp", "partition", "offset")
    return decoded_first.withColumn("position", F.row_number().over(order).cast("int")).select(
        "position", "partition", "offset", "timestamp", "key", "record", "error")


def first_messages(log: DataFrame, topic: str, n: int = 5) -> DataFrame:
    """The first ``n`` messages of ``topic`` by timestamp, partition and offset."""
    return first_distinct(log.where(F.col("topic") == topic), n,
                          ["timestamp", "partition", "offset"], list(MESSAGE_KEY))


def first_of_each_topic(log: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` messages of every topic, as :func:`first_messages` orders them, with their ``position``.

    Each task passes on its own first messages only. Copies of a message share their place.
    """
    order = Window.partitionBy("topic").orderBy("timestamp", "partition", "offset")
    return (log.withColumn("position", F.dense_rank().over(order)).where(F.col("position") <= n)
            .dropDuplicates(list(MESSAGE_KEY)))


def reader_fields(schema_fields: DataFrame, subject: str, version: int) -> list[dict]:
    """The fields of one registered schema, in position order (bounded metadata)."""
    rows = (schema_fields.where((F.col("subject") == subject) & (F.col("version") == version))
            .select("position", "name", "type", "has_default", "default_value", "aliases")
            .distinct().orderBy("position").collect())
    if not rows:
        raise ValueError(f"no schema {subject} version {version}")
    return [r.asDict() for r in rows]


def resolution(schema_fields: DataFrame, reader: list[dict]) -> DataFrame:
    """Per writer schema id: for each reader field the matched writer field (same name,
    else one named by an alias) or null, and whether every reader field resolves (a
    match of the same type, or a default)."""
    writers = schema_fields.select(F.col("schema_id").alias("w_id"),
                                   F.col("version").alias("writer_version"),
                                   F.col("name").alias("w_name"), F.col("type").alias("w_type"))
    ids = writers.select("w_id", "writer_version").distinct()
    aggs, ok = [], F.lit(True)
    for f in reader:
        name, aliases = f["name"], list(f["aliases"] or [])
        by_name = F.max(F.when(F.col("w_name") == name, F.col("w_type")))
        alias_hit = F.col("w_name").isin(*aliases) if aliases else F.lit(False)
        alias_name = F.min(F.when(alias_hit, F.col("w_name")))
        aliases_type = F.min_by(F.col("w_type"), F.when(alias_hit, F.col("w_name")))
        aggs += [by_name.alias(f"t_{name}"), alias_name.alias(f"a_{name}"),
                 aliases_type.alias(f"at_{name}")]
    per_id = writers.groupBy("w_id").agg(*aggs)
    cols = []
    for f in reader:
        name = f["name"]
        src = F.when(F.col(f"t_{name}").isNotNull(), F.lit(name)).otherwise(F.col(f"a_{name}"))
        src_type = F.coalesce(F.col(f"t_{name}"), F.col(f"at_{name}"))
        fits = F.when(src.isNull(), F.lit(bool(f["has_default"]))).otherwise(src_type == f["type"])
        ok = ok & fits
        cols.append(src.alias(f"src_{name}"))
    return ids.join(per_id, "w_id").select("w_id", "writer_version", *cols, ok.alias("compatible"))


def _default_value(f: dict):
    """The reader default (JSON text) as a column of the reader field's type."""
    if not f["has_default"] or f["default_value"] is None:
        return F.lit(None).cast(AVRO_TYPES[f["type"]])
    wrapped = F.lit('{"v":' + f["default_value"] + "}")
    return F.get_json_object(wrapped, "$.v").cast(AVRO_TYPES[f["type"]])


def evolve_records(decoded: DataFrame, schema_fields: DataFrame, subject: str,
                   reader_version: int) -> DataFrame:
    """Read decoded records of any registered version as one reader schema.

    Adds ``writer_version``, ``compatible`` and one column per reader field (null when
    the message is incompatible). Writer fields that match no reader field are dropped.
    """
    reader = reader_fields(schema_fields, subject, reader_version)
    res = resolution(schema_fields, reader)
    joined = decoded.join(res, decoded["schema_id"] == res["w_id"], "left")
    values = F.from_json(F.col("record"), "map<string,string>")
    staged = joined.withColumn("_m", values)
    compatible = F.coalesce(F.col("compatible"), F.lit(False))
    out = staged.withColumn("compatible", compatible)
    for f in reader:
        name, spark_type = f["name"], AVRO_TYPES[f["type"]]
        src = F.col(f"src_{name}")
        value = F.when(src.isNotNull(), F.element_at(F.col("_m"), src).cast(spark_type)) \
            .otherwise(_default_value(f))
        out = out.withColumn(f"_r_{name}", F.when(F.col("compatible"), value))
    names = [f["name"] for f in reader]
    keep = [c for c in decoded.columns if c not in names]
    return out.select(*keep, "writer_version", "compatible",
                      *[F.col(f"_r_{n}").alias(n) for n in names])


def upgrade_records(decoded: DataFrame, schema_fields: DataFrame, subject: str, version: int) -> DataFrame:
    """Decoded messages (with ``raw_key`` and ``old_value``, the bytes as stored) encoded again under one version.

    Output: ``topic, partition, offset, key, timestamp, old_schema_id, value, error, old_value``. A message that
    can't be read keeps its error, one that the version can't read gets ``incompatible``; both have no value.
    """
    fields = reader_fields(schema_fields, subject, version)
    names, types = [f["name"] for f in fields], [f["type"] for f in fields]
    schema_id = (schema_fields.where((F.col("subject") == subject) & (F.col("version") == version))
                 .select("schema_id").first()[0])
    evolved = evolve_records(decoded.withColumnRenamed("error", "unreadable"), schema_fields, subject, version)
    encoded = encode_records(evolved, names, types, schema_id, key=None)
    fits = F.col("compatible") & F.col("unreadable").isNull()
    reason = F.when(fits, F.col("error")).otherwise(F.coalesce("unreadable", F.lit("incompatible")))
    return encoded.select("topic", "partition", "offset", F.col("raw_key").alias("key"), "timestamp",
                          F.col("schema_id").alias("old_schema_id"), F.when(fits, F.col("value")).alias("value"),
                          reason.alias("error"), "old_value")


# Directions each compatibility mode checks, and whether it checks all earlier versions.
MODES = {
    "BACKWARD": (("BACKWARD",), False),
    "FORWARD": (("FORWARD",), False),
    "FULL": (("BACKWARD", "FORWARD"), False),
    "BACKWARD_TRANSITIVE": (("BACKWARD",), True),
    "FORWARD_TRANSITIVE": (("FORWARD",), True),
    "FULL_TRANSITIVE": (("BACKWARD", "FORWARD"), True),
    "NONE": ((), False),
}
DEFAULT_MODE = "BACKWARD"


def subject_modes(schema_fields: DataFrame, policies: DataFrame) -> DataFrame:
    """Compatibility mode per subject: its own policy, else the global one (null
    subject), else BACKWARD."""
    subjects = schema_fields.select("subject").distinct()
    own = policies.where(F.col("subject").isNotNull()).groupBy("subject") \
        .agg(F.max("mode").alias("own_mode"))
    glob = policies.where(F.col("subject").isNull()).select("mode").limit(1).collect()
    fallback = glob[0]["mode"] if glob else DEFAULT_MODE
    return (subjects.join(own, "subject", "left")
            .select("subject", F.coalesce("own_mode", F.lit(fallback)).alias("mode")))


def _mode_table(spark) -> DataFrame:
    rows = [(m, d, t) for m, (dirs, t) in MODES.items() for d in dirs]
    return spark.createDataFrame(rows, "mode string, direction string, transitive boolean")


def messages_per_schema(log: DataFrame) -> DataFrame:
    """Stored messages per header schema id."""
    return (messages(log.withColumn("schema_id", header_schema_id("value")), cols=["schema_id"])
            .where(F.col("schema_id").isNotNull())
            .groupBy("schema_id").agg(F.count(F.lit(1)).alias("records")))


def audit_compatibility(log: DataFrame, schema_fields: DataFrame, policies: DataFrame) -> DataFrame:
    """Per subject and version: each change against an earlier version that breaks the
    subject's mode, with the number of stored records it affects.

    BACKWARD means the new version reads data of the earlier one: a new field with no
    default, or a changed type, breaks it and affects the earlier version's records.
    FORWARD means the earlier version reads new data: a removed field with no default,
    or a changed type, breaks it and affects the new version's records. FULL checks
    both; the TRANSITIVE forms check every earlier version, the others only the
    previous one. A reader's field matches the writer's of the same name or of one of the reader's aliases,
    as in :func:`evolve_records`.
    """
    spark = log.sparkSession
    versions = schema_fields.select("subject", "version", "schema_id").distinct()
    modes = subject_modes(schema_fields, policies).join(F.broadcast(_mode_table(spark)), "mode")
    new = versions.select("subject", F.col("version").alias("version"),
                          F.col("schema_id").alias("new_id"))
    old = versions.select("subject", F.col("version").alias("compared_version"),
                          F.col("schema_id").alias("old_id"))
    pairs = new.join(old, "subject").where(F.col("compared_version") < F.col("version"))
    previous = pairs.groupBy("subject", "version").agg(F.max("compared_version").alias("_prev"))
    pairs = (pairs.join(previous, ["subject", "version"]).join(modes, "subject")
             .where(F.col("transitive") | (F.col("compared_version") == F.col("_prev")))
             .drop("_prev", "transitive"))
    fields = schema_fields.select("schema_id", "name", "type", "has_default", "aliases").distinct()
    checks = (pairs.withColumn("reader_id", F.when(F.col("direction") == "BACKWARD", F.col("new_id"))
                               .otherwise(F.col("old_id")))
              .withColumn("writer_id", F.when(F.col("direction") == "BACKWARD", F.col("old_id"))
                          .otherwise(F.col("new_id"))))
    r = fields.select(F.col("schema_id").alias("reader_id"), F.col("name").alias("field"),
                      F.col("type").alias("r_type"), "has_default",
                      F.col("aliases").alias("r_aliases"))
    w = fields.select(F.col("schema_id").alias("writer_id"), F.col("name").alias("w_name"),
                      F.col("type").alias("w_type"))
    with_reader = checks.join(r, "reader_id")
    match = (F.col("field") == F.col("w_name")) | F.array_contains("r_aliases", F.col("w_name"))
    matched = with_reader.join(w, (with_reader["writer_id"] == w["writer_id"]) & match, "left") \
        .drop(w["writer_id"])
    keys = ["subject", "version", "compared_version", "mode", "direction", "field", "reader_id",
            "writer_id", "new_id", "old_id", "r_type", "has_default"]
    resolved = matched.groupBy(*keys).agg(
        F.coalesce(F.max(F.when(F.col("field") == F.col("w_name"), F.col("w_type"))),
                   F.max("w_type")).alias("w_type"))
    missing = F.when(F.col("direction") == "BACKWARD", F.lit("added_field_without_default")) \
        .otherwise(F.lit("removed_field_without_default"))
    change = (F.when(F.col("w_type").isNull() & ~F.col("has_default"), missing)
              .when(F.col("w_type").isNotNull() & (F.col("w_type") != F.col("r_type")),
                    F.lit("type_changed")))
    broken = resolved.withColumn("change", change).where(F.col("change").isNotNull())
    counts = messages_per_schema(log)
    affected_id = F.when(F.col("direction") == "BACKWARD", F.col("old_id")).otherwise(F.col("new_id"))
    out = broken.withColumn("affected_id", affected_id)
    out = out.join(counts, out["affected_id"] == counts["schema_id"], "left")
    return out.select("subject", "version", "compared_version", "mode", "direction", "change",
                      "field", F.coalesce("records", F.lit(0)).cast("long").alias("affected_records"))


def merge_streams(*streams: DataFrame) -> DataFrame:
    """One stream fed by several producers: a union by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), streams)
