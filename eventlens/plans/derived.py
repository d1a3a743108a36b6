"""Jobs over all named derived tables: rebuilding them in one place, publishing them as topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans import enrich, fraud, users
from eventlens.schemas import PUBLISHED_TOPICS
from eventlens.session import work_dir
from eventlens.sources.log import encode_records
from eventlens.sources.published import default_place, read_published
from eventlens.sources.sinks import materialize, write_table

TABLES = ("department_table", "country_risk_table", "users", "user_department_stream",
          "user_activity_stream", "filtered_user_activity", "fraud_alerts")


def refresh_derived_tables(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """Publish every derived table anew; one row per table with the rows read back from it."""
    place = place or default_place(spark, base_dir)
    enrich.filtered_user_activity(spark, base_dir, place)  # and the four tables that lead to it
    users.current_users(spark, base_dir, place)
    fraud.fraud_alerts(spark, base_dir, place)
    counts = [read_published(spark, place, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in TABLES]
    return reduce(DataFrame.unionByName, counts)


def encoded_topic(table: DataFrame, topic: str, schema_id: int, fields: tuple[str, ...]) -> DataFrame:
    """Rows of a derived table as messages of ``topic`` keyed by user: topic, login_seq, user_seq,
    key, value, event_time and error (naming the first null field; such a row has no value)."""
    typed = table.select(*[F.col(n) for n in ("login_seq", "user_seq", "event_time")],
                         *[F.col(f.lower()).alias(f) for f in fields])
    types = ["double" if typed.schema[f].dataType.typeName() == "double" else "string" for f in fields]
    return encode_records(typed, list(fields), types, schema_id, key="USER_ID").select(
        F.lit(topic).alias("topic"), "login_seq", "user_seq", "key", "value", "event_time", "error")


def publish_derived_streams(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """The user-department stream and the high-risk activity as framed log messages.

    The messages are stored in the log's shape, by topic; rows with a null field are kept apart with
    their error. An offset is unique within its topic, but numbers are left out."""
    place = place or default_place(spark, base_dir)
    activity = enrich.filtered_user_activity(spark, base_dir, place)  # publishes both tables
    departments = read_published(spark, place, "user_department_stream").select(
        F.lit(None).cast("long").alias("login_seq"), F.col("seq").alias("user_seq"), "*")
    tables = {"user_department_stream": departments, "filtered_user_activity": activity}
    root = work_dir(spark, "publish_derived_streams")
    encoded = reduce(DataFrame.unionByName, [encoded_topic(tables[name], *PUBLISHED_TOPICS[name]) for name in tables])
    stored = materialize(spark, encoded, f"{root}/encoded")
    write_table(stored.where(F.col("error").isNull()).select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.col("event_time").alias("timestamp")), f"{root}/log", ["topic"])
    write_table(stored.where(F.col("error").isNotNull()), f"{root}/not_encoded")
    return stored.select("topic", "login_seq", "user_seq", "value", "error")
