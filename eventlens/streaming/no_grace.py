"""Alerts on a stream with the no-grace rule of a per-partition window store.

A failed login is dropped when, in its log partition, a failed login with a later
window end has already been seen: the window has closed. Spark's watermark is global
and moves between micro-batches, so this job keeps the rule itself. Each micro-batch
(arriving in ``seq`` order) takes the stored stream time of every partition, extends it
through the batch with the blocked running maximum, drops late rows, adds the rest to
the stored per-window counts, and writes what changed in both tables; a replayed
batch overwrites its own output. Copies of a message are dropped by ``seq``
over the whole stream, without a watermark: one partition may lag days behind another and its
rows still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.columns import alert_text, utc_date
from eventlens.operators.fraud import THRESHOLD, with_window
from eventlens.operators.scans import running_max_before
from eventlens.session import work_dir
from eventlens.sources.merged import MergedTable
from eventlens.sources.sinks import days_of
from eventlens.streaming.alerts import distinct_failed
from eventlens.streaming.backlog import catch_up

KEYS = ["user_id", "window_start", "window_end"]


def _counts(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, f"{root}/counts", ["day", *KEYS], ("day",))


def start_no_grace_alerts(logins: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Keep ``<root>/counts`` (non-late failed logins per user and window) and
    ``<root>/stream_time`` (per log partition) up to date from a login stream."""
    spark = logins.sparkSession
    stored_times = MergedTable(spark, f"{root}/stream_time", ["topic_partition"])
    stored_counts = _counts(spark, root)
    failed = (distinct_failed(logins.where(F.col("login_status") == F.lit("FAILED")))
              .select("seq", "user_id", "topic_partition", "event_time"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.count() == 0:
            batch.unpersist()
            return
        times = stored_times.before(batch_id)
        counts = stored_counts.before(batch_id)
        rows = running_max_before(with_window(batch), ["topic_partition"], "seq", "event_time",
                                  "_inside")
        if times is not None:
            rows = rows.join(times.withColumnRenamed("stream_time", "_before"), "topic_partition", "left")
        else:
            rows = rows.withColumn("_before", F.lit(None).cast("timestamp"))
        stream_time = F.greatest("_before", "_inside")
        kept = rows.where(~F.coalesce(stream_time >= F.col("window_end"), F.lit(False)))
        new_counts = kept.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("failed_count"))
        if counts is not None:  # only the days of the batch are read, and only its windows written
            before = (counts.where(F.col("day").isin(days_of(batch, "event_time")))
                      .select(*KEYS, F.col("failed_count").alias("earlier")))
            new_counts = (new_counts.join(before, KEYS, "left").select(
                *KEYS, (F.col("failed_count") + F.coalesce("earlier", F.lit(0))).alias("failed_count")))
        stored_counts.write(new_counts.withColumn("day", utc_date("window_start")), batch_id)
        batch_times = batch.groupBy("topic_partition").agg(F.max("event_time").alias("stream_time"))
        if times is not None:
            batch_times = (times.select("topic_partition", "stream_time").unionByName(batch_times)
                           .groupBy("topic_partition").agg(F.max("stream_time").alias("stream_time")))
        stored_times.write(batch_times, batch_id)
        batch.unpersist()

    writer = failed.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def no_grace_alert_table(spark: SparkSession, root: str, threshold: int = THRESHOLD) -> DataFrame:
    """Windows whose non-late failed logins exceed the threshold, with the alert text."""
    counts = _counts(spark, root).newest()
    if counts is None:
        return spark.createDataFrame(
            [], "user_id string, window_start timestamp, window_end timestamp, "
                "failed_count long, alert string")
    return (counts.where(F.col("failed_count") > threshold)
            .select(*KEYS, F.col("failed_count").cast("long").alias("failed_count"),
                    alert_text("failed_count").alias("alert")))


def fraud_alerts_no_grace_stream(spark: SparkSession, base_dir: str,
                                 root: str | None = None) -> DataFrame:
    """Run the no-grace alert job over ``login_events`` read as a stream."""
    root = root or work_dir(spark, "fraud_alerts_no_grace_stream")
    catch_up(spark, base_dir, "login_events", lambda rows: start_no_grace_alerts(rows, root))
    return no_grace_alert_table(spark, root)
