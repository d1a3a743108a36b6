"""User activity straight from the message log.

Each micro-batch decodes its login and user messages, appends them to two typed tables that other
streams can follow, and pairs them with each other and with the stored messages of the days around
them. Those tables are the join's buffer: nothing is held in memory from batch to batch, only days
near the new messages are read, and no message comes too late to be paired. Every table is written
under ``batch_id=<n>``, so a batch replayed after a stop overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.columns import utc_date
from eventlens.operators import changelog, enrich, records
from eventlens.session import work_dir
from eventlens.sources import log as logio
from eventlens.sources.published import publish
from eventlens.sources.sinks import write_batch
from eventlens.sources.tables import read_stream, read_table
from eventlens.streaming.alerts import run_to_end

# Topic, version that its records are read as, and fields of each typed table.
LOGINS = ("login-events", 2, ["user_id", "login_id", "login_status", "device"])
USERS = ("user-events", 3, ["user_id", "country", "salary"])
RISKS = "country-risk-events"
COLUMNS = ["login_partition", "login_offset", "user_partition", "user_offset", "user_id", "login_id", "login_status",
           "device", "country", "salary", "risk_level", "event_time", "high_risk"]


def risk_versions(log: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """Validity ranges of the country risks on the log: a record with a risk level sets that of
    its key, a message without a value deletes it, and other messages change nothing."""
    decoded = logio.decode_records(records.messages(log.where(F.col("topic") == RISKS)), schema_fields)
    changes = decoded.select(F.col("key").alias("country"), F.get_json_object("record", "$.risk_level").alias("risk_level"),
                             F.struct("partition", "offset").alias("seq"), F.col("timestamp").alias("event_time"), "error")
    deleted = F.coalesce(F.col("error") == "null_value", F.lit(False))
    kept = changes.where(F.col("country").isNotNull() & (F.col("risk_level").isNotNull() | deleted))
    return changelog.validity_ranges(kept, "country", ["risk_level"], dedupe=False)


def typed_messages(decoded: DataFrame, schema_fields: DataFrame, kind: tuple[str, int, list[str]]) -> DataFrame:
    """Readable records of one topic under one version of its schema, with place, time and day."""
    topic, version, fields = kind
    readable = decoded.where((F.col("topic") == topic) & F.col("error").isNull())
    evolved = records.evolve_records(readable, schema_fields, logio.subject_of(topic), version)
    return evolved.where("compatible").select("partition", "offset", F.col("timestamp").alias("event_time"), *fields,
                                              utc_date("timestamp").alias("day"))


def _pairs(logins: DataFrame, users: DataFrame) -> DataFrame:
    place = F.struct("partition", "offset")
    return enrich.interval_join(
        logins.select(place.alias("login_seq"), *LOGINS[2], F.col("event_time").alias("login_time")),
        users.select(place.alias("user_seq"), *USERS[2], F.col("event_time").alias("user_time")),
        "user_id", "login_time", "user_time")


def _near(rows: DataFrame) -> Column:
    """Condition: the day is at most one away from a day of ``rows``."""
    days = rows.select(F.explode(F.array(F.date_sub("day", 1), "day", F.date_add("day", 1))).alias("day")).distinct()
    return F.col("day").isin([r["day"] for r in days.collect()])


def start_log_activity(log: DataFrame, schema_fields: DataFrame, risks: DataFrame, root: str,
                       once: bool = True) -> StreamingQuery:
    """Append to ``<root>/logins`` and ``<root>/users`` (typed messages), ``<root>/user_activity``
    and ``<root>/high_risk_activity``, from the log read as a stream."""
    spark = log.sparkSession
    unique = log.where(F.col("topic").isin(LOGINS[0], USERS[0])).dropDuplicates(["topic", "partition", "offset"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        decoded = logio.decode_records(batch, schema_fields).persist()
        sides = []
        for name, kind in (("logins", LOGINS), ("users", USERS)):
            rows = typed_messages(decoded, schema_fields, kind)
            write_batch(rows, f"{root}/{name}", batch_id, ["day"])
            stored = spark.read.schema(rows.schema.add("batch_id", "long")).parquet(f"{root}/{name}")
            sides += [stored.where(F.col("batch_id") == batch_id), stored.where(F.col("batch_id") < batch_id)]
        decoded.unpersist()
        new_logins, old_logins, new_users, old_users = sides
        pairs = (_pairs(new_logins, new_users)
                 .unionByName(_pairs(new_logins, old_users.where(_near(new_logins))))
                 .unionByName(_pairs(old_logins.where(_near(new_users)), new_users)))
        activity = enrich.user_activity(pairs, risks).select(
            F.col("login_seq.partition").alias("login_partition"), F.col("login_seq.offset").alias("login_offset"),
            F.col("user_seq.partition").alias("user_partition"), F.col("user_seq.offset").alias("user_offset"), "*",
            F.coalesce(enrich.is_high_risk(), F.lit(False)).alias("high_risk")).select(*COLUMNS)
        write_batch(activity, f"{root}/user_activity", batch_id)
        written = spark.read.schema(activity.schema).parquet(f"{root}/user_activity/batch_id={int(batch_id)}")
        write_batch(written.where("high_risk"), f"{root}/high_risk_activity", batch_id)

    writer = unique.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def log_activity_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the activity job over ``topic_log`` read as a stream and return all activity. The
    country risks known at the start are kept beside it as the table ``country_risks``."""
    root = root or work_dir(spark, "log_activity_stream")
    schema_fields = read_table(spark, base_dir, "schema_fields")
    risks = publish(spark, risk_versions(read_table(spark, base_dir, "topic_log"), schema_fields), root, "country_risks")
    run_to_end(start_log_activity(read_stream(spark, base_dir, "topic_log"), schema_fields, risks, root))
    return spark.read.parquet(f"{root}/user_activity").select(*COLUMNS)
