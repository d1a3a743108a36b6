"""Continuous enrichment: high-risk activity and the user-department stream.

- Activity joins two streams (logins and user events) within an hour, with event-time
  watermarks on both sides so join state is dropped once no later row can match, then
  joins the country risk versions as a static table and filters high-risk rows. The
  file sink with a checkpoint writes every row exactly once across restarts.
- The user-department stream joins each user event (copies dropped by ``seq``, exactly)
  to the department version valid at its time, a static table known before the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators import changelog, enrich
from eventlens.operators.enrich import HOUR_MS
from eventlens.session import work_dir
from eventlens.sources.tables import read_stream, read_table, read_user_stream
from eventlens.streaming.alerts import run_to_end

GRACE = "24 hours"
WITHIN = "1 hour"

ACTIVITY_COLUMNS = ["login_seq", "user_seq", "user_id", "login_id", "login_status", "device",
                    "country", "salary", "risk_level", "event_time"]


def activity_pairs(logins: DataFrame, user_events: DataFrame, grace: str = GRACE) -> DataFrame:
    """Every login with every user event of the same user within an hour, as two streams."""
    # The hour in the join key spreads an account under attack over many state partitions.
    hour = F.floor(F.unix_micros("event_time") / (HOUR_MS * 1000))
    l = (logins.withWatermark("event_time", grace).dropDuplicates(["seq", "event_time"])
         .select(F.col("seq").alias("login_seq"), F.col("user_id").alias("l_user_id"),
                 "login_id", "login_status", "device", F.col("event_time").alias("login_time"),
                 hour.alias("l_hour")))
    u = (user_events.withWatermark("event_time", grace).dropDuplicates(["seq", "event_time"])
         .select(F.col("seq").alias("user_seq"), F.col("user_id").alias("u_user_id"), "country",
                 "salary", F.col("event_time").alias("user_time"),
                 F.explode(F.array(hour - 1, hour, hour + 1)).alias("u_hour")))
    pairs = l.join(u, F.expr(f"""l_user_id = u_user_id AND l_hour = u_hour
        AND user_time >= login_time - INTERVAL {WITHIN}
        AND user_time <= login_time + INTERVAL {WITHIN}"""), "inner")
    return pairs.withColumnRenamed("l_user_id", "user_id").drop("u_user_id", "l_hour", "u_hour")


def activity_stream_rows(logins: DataFrame, user_events: DataFrame, risk_versions: DataFrame,
                         grace: str = GRACE) -> DataFrame:
    """Streaming user activity rows (every login-user pair within an hour with the
    country risk at the pair's time) from the login and user streams."""
    return enrich.user_activity(activity_pairs(logins, user_events, grace), risk_versions)


def activity_rows(logins: DataFrame, user_events: DataFrame, risk_versions: DataFrame,
                  grace: str = GRACE) -> DataFrame:
    """Streaming high-risk activity rows from the login and user streams. Rows that cannot
    qualify leave before they enter any state."""
    return enrich.high_risk_activity(activity_stream_rows(
        logins.where(enrich.off_corporate_failure()), user_events.where(enrich.paid_over()), risk_versions, grace))


def start_activity(logins: DataFrame, user_events: DataFrame, risk_versions: DataFrame,
                   root: str, once: bool = True) -> StreamingQuery:
    """Append high-risk activity to the Parquet table ``<root>/filtered_user_activity``."""
    rows = activity_rows(logins, user_events, risk_versions).select(*ACTIVITY_COLUMNS)
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", f"{root}/filtered_user_activity")
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def activity_stream_continuous(spark: SparkSession, base_dir: str,
                               root: str | None = None) -> DataFrame:
    """Run continuous high-risk activity over the login and user streams to the end of
    the input and return the appended table."""
    root = root or work_dir(spark, "activity_stream_continuous")
    versions = changelog.country_risk_versions(read_table(spark, base_dir, "country_risk_changes"))
    run_to_end(start_activity(read_stream(spark, base_dir, "login_events"),
                              read_stream(spark, base_dir, "user_events"), versions, root))
    return spark.read.parquet(f"{root}/filtered_user_activity").select(*ACTIVITY_COLUMNS)


def start_user_department(user_events: DataFrame, department_versions: DataFrame, root: str,
                          once: bool = True) -> StreamingQuery:
    """Append each user event, with its department version, to
    ``<root>/user_department_stream``; copies of an event are dropped exactly."""
    users = user_events.dropDuplicates(["seq"])
    rows = enrich.user_department(users, department_versions, dedupe=False)
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", f"{root}/user_department_stream")
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def user_department_stream_continuous(spark: SparkSession, base_dir: str,
                                      root: str | None = None) -> DataFrame:
    """Run the user-department stream over ``user_events`` and return its table."""
    root = root or work_dir(spark, "user_department_stream_continuous")
    versions = changelog.department_versions(read_table(spark, base_dir, "department_changes"))
    run_to_end(start_user_department(read_user_stream(spark, base_dir, streaming=True), versions,
                                     root))
    return spark.read.parquet(f"{root}/user_department_stream")
