"""Jobs over the message log: decoding, text views, raw filters, schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators import records
from eventlens.operators.fraud import fraud_alert_updates
from eventlens.schemas import LOGIN_FIELDS
from eventlens.session import work_dir
from eventlens.sources import log as logio
from eventlens.sources.sinks import materialize, write_table
from eventlens.sources.tables import distinct_by, read_table

LOGIN_SUBJECT = "login-events-value"
USER_SUBJECT = "user-events-value"
ALERT_TOPIC = "fraud-alerts"
#: The schema version that each topic's records are upgraded to.
UPGRADES = {"user-events": (USER_SUBJECT, 3), "login-events": (LOGIN_SUBJECT, 2)}


def _decoded(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    log = read_table(spark, base_dir, "topic_log")
    if topic is not None:
        log = log.where(F.col("topic") == topic)
    return logio.decode_records(records.messages(log), read_table(spark, base_dir, "schema_fields"))


def write_decoded(spark: SparkSession, decoded: DataFrame, schema_fields: DataFrame, root: str) -> DataFrame:
    """Write all decoded messages, one typed table per topic for readable records and a
    quarantine table for unreadable ones; return the table of all messages. It is stored by
    topic, so that each typed table reads its own messages only."""
    stored = materialize(spark, decoded, f"{root}/messages", ["topic"]).select(*decoded.columns)
    for topic, fields in logio.topic_types(schema_fields).items():
        write_table(logio.typed_records(stored, topic, fields), f"{root}/topics/{topic}")
    write_table(stored.where(F.col("error").isNotNull()), f"{root}/quarantine")
    return stored


def decode_topic_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message decoded by its schema id; readable records also land in typed
    per-topic tables, unreadable ones in a quarantine with the reason and raw bytes."""
    return write_decoded(spark, _decoded(spark, base_dir), read_table(spark, base_dir, "schema_fields"),
                         work_dir(spark, "decode_topic_log"))


def read_text_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's key and value as UTF-8 text, with validity flags."""
    return logio.text_view(records.messages(read_table(spark, base_dir, "topic_log")))


def encode_login_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login rows as log messages: user id key, value framed under the first login
    schema; rows with a null field get an error instead of a value. The encoded
    messages are also written in the log's shape (key, value, topic, partition, offset,
    timestamp), with the login's partition, its ``seq`` as the offset and its time."""
    logins = distinct_by(read_table(spark, base_dir, "login_events"), "seq")
    schema_fields = read_table(spark, base_dir, "schema_fields")
    fields = records.reader_fields(schema_fields, LOGIN_SUBJECT, 1)
    schema_id = (schema_fields.where((F.col("subject") == LOGIN_SUBJECT) & (F.col("version") == 1))
                 .select("schema_id").limit(1).collect()[0][0])
    names, types = [f["name"] for f in fields], [f["type"] for f in fields]
    if tuple(names) != LOGIN_FIELDS:
        raise ValueError(f"unexpected login schema fields {names}")
    encoded = logio.encode_records(logins, names, types, schema_id, key="user_id")
    root = work_dir(spark, "encode_login_records")
    stored = materialize(spark, encoded.select("seq", "key", "value", "error", "topic_partition",
                                               "event_time"), f"{root}/encoded")
    write_table(stored.where(F.col("value").isNotNull()).select(
        "key", "value", F.lit("login-events").alias("topic"),
        F.col("topic_partition").alias("partition"), F.col("seq").alias("offset"),
        F.col("event_time").alias("timestamp")), f"{root}/log")
    return stored.select("seq", "key", "value", "error")


def payload_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw login messages whose value bytes contain FAILED anywhere."""
    return records.payload_contains(read_table(spark, base_dir, "topic_log"))


def raw_fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert rule on raw messages, written as alert records keyed by message key."""
    alerts = records.raw_fraud_alerts(read_table(spark, base_dir, "topic_log"))
    return materialize(spark, alerts, f"{work_dir(spark, 'raw_fraud_alerts')}/alerts")


def peek_topic(spark: SparkSession, base_dir: str, topic: str = "login-events",
               n: int = 5) -> DataFrame:
    """The first n messages of a topic, decoded."""
    first = records.first_messages(read_table(spark, base_dir, "topic_log"), topic, n)
    decoded = logio.decode_records(first, read_table(spark, base_dir, "schema_fields"))
    return records.peek(decoded)


def write_alert_topic(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Every alert update as a text message of the topic ``fraud-alerts``, stored in the log's shape: the user
    as key, the alert as value, the ``seq`` of the login that raised it as offset, the end of its window as time."""
    updates = fraud_alert_updates(read_table(spark, base_dir, "login_events"))
    return materialize(spark, updates.select(
        F.encode("user_id", "UTF-8").alias("key"), F.encode("alert", "UTF-8").alias("value"),
        F.lit(ALERT_TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.col("window_end").alias("timestamp")), path)


def browse_topics(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first n messages of every topic: records decoded, and the stored alert topic as plain text."""
    log = read_table(spark, base_dir, "topic_log").where(F.col("topic") != ALERT_TOPIC)
    first = records.first_of_each_topic(log, n)
    decoded = logio.decode_records(first, read_table(spark, base_dir, "schema_fields"), ("position",)).select(
        "topic", "position", F.lit("AVRO").alias("type"), "key", "record", "error",
        F.lit(None).cast("string").alias("text"))
    alerts = write_alert_topic(spark, base_dir, f"{work_dir(spark, 'browse_topics')}/{ALERT_TOPIC}")
    # Alerts are shown in the order of their offsets.
    shown = logio.text_view(alerts.orderBy("offset").limit(n)).withColumn(
        "position", F.row_number().over(Window.partitionBy("topic").orderBy("offset"))).select(
        "topic", "position", F.lit("STRING").alias("type"), F.col("key_text").alias("key"),
        F.lit(None).cast("string").alias("record"), F.lit(None).cast("string").alias("error"),
        F.trim("value_text").alias("text"))
    return records.merge_streams(decoded, shown)


def upgrade_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and login records rewritten under one schema version per topic, so that older ones can be retired.

    The new messages are stored in the log's shape. Messages that can't be read, or not as that version,
    are kept apart with their bytes and the reason."""
    fields = read_table(spark, base_dir, "schema_fields")
    log = read_table(spark, base_dir, "topic_log").withColumn("raw_key", F.col("key")).withColumn("old_value", F.col("value"))
    upgraded = []
    for topic, (subject, version) in UPGRADES.items():
        messages = logio.decode_records(records.messages(log.where(F.col("topic") == topic)), fields, ("raw_key", "old_value"))
        upgraded.append(records.upgrade_records(messages, fields, subject, version))
    root = work_dir(spark, "upgrade_log_records")
    stored = materialize(spark, records.merge_streams(*upgraded), f"{root}/upgraded")
    write_table(stored.where(F.col("error").isNull()).select("key", "value", "topic", "partition", "offset", "timestamp"),
                f"{root}/log", ["topic"])
    write_table(stored.where(F.col("error").isNotNull()).drop("value").withColumnRenamed("old_value", "raw"),
                f"{root}/quarantine")
    return stored.drop("old_value")


def schema_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored messages per topic and schema version."""
    return records.schema_usage(read_table(spark, base_dir, "topic_log"),
                                read_table(spark, base_dir, "schema_fields"))


def _evolved(spark: SparkSession, base_dir: str, topic: str, subject: str,
             version: int) -> DataFrame:
    decoded = _decoded(spark, base_dir, topic=topic).where(F.col("error").isNull())
    return records.evolve_records(decoded, read_table(spark, base_dir, "schema_fields"),
                                  subject, version)


def evolve_user_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """User records of every version read as user-events-value version 3."""
    out = _evolved(spark, base_dir, "user-events", USER_SUBJECT, 3)
    return out.select("partition", "offset", "writer_version", "compatible", "user_id", "name",
                      "email_address", "country", "department_id", "salary", "status",
                      "created_timestamp")


def _evolved_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return _evolved(spark, base_dir, "login-events", LOGIN_SUBJECT, 2)


def evolve_login_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login records of every version read as login-events-value version 2."""
    return _evolved_logins(spark, base_dir).select(
        "partition", "offset", "timestamp", "writer_version", "compatible", *LOGIN_FIELDS,
        "geo_country")


def audit_compatibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subject and version, the breaking changes and the stored records each affects."""
    return records.audit_compatibility(read_table(spark, base_dir, "topic_log"),
                                       read_table(spark, base_dir, "schema_fields"),
                                       read_table(spark, base_dir, "compat_policies"))


def merge_login_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed login events and compatible login records from the log, as one stream."""
    events = distinct_by(read_table(spark, base_dir, "login_events"), "seq").select(
        F.lit("events").alias("source"), *LOGIN_FIELDS, "event_time")
    from_log = (_evolved_logins(spark, base_dir).where("compatible")
                .select(F.lit("log").alias("source"), *LOGIN_FIELDS,
                        F.col("timestamp").alias("event_time")))
    return records.merge_streams(events, from_log)
