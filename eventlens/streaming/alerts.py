"""Continuous fraud alerts and hopping login statistics.

Both jobs read logins as a stream, drop copies of a message, aggregate per window in
update mode and hand every micro-batch's updated counts to an idempotent sink: a batch
replayed after a failure overwrites its own output. The alerts count every failed login
however late it arrives: a log partition can lag days behind the others, and a watermark,
which is common to all partitions, would drop its rows. Their state holds the ``seq`` of
each failed login and the count of each window; a job that may drop old rows bounds it with
``lateness``. The hopping statistics drop rows more than a day behind. They count each login once, in a slot as
long as the windows' advance, since overlapping windows are sums of such slots; what earlier batches held is
looked up in stored tables, so that no state has to fit in memory. Each batch adds the counts
that it changed to a keyed table, so results show counts as they arrive, not only those of closed windows,
and reading them costs the same after many batches as after few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.columns import alert_text, hopping_window, is_failed, status_is, utc_date
from eventlens.operators.fraud import THRESHOLD
from eventlens.operators.records import MESSAGE_KEY, value_contains
from eventlens.session import work_dir
from eventlens.sources.merged import MergedTable
from eventlens.sources.sinks import days_of
from eventlens.sources.tables import read_stream
from eventlens.streaming.arrivals import Arrivals

HOPPING_LATENESS = "24 hours"
HOPPING_SIZE, HOPPING_ADVANCE = "30 minutes", "5 minutes"  # a window is a whole number of advances
SLOT_KEYS = ["user_id", "slot_start"]
RETENTION = "24 hours"  # of windows in each user's current activity
WINDOW_KEYS = ["user_id", "window_start"]
WINDOW_COUNTS = "user_id string, window_start timestamp, window_end timestamp, failed_count long"


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, then surface
    any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, sink, checkpoint: str, mode: str, once: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def distinct_failed(failed: DataFrame, lateness: str | None = None) -> DataFrame:
    """A stream of logins without copies: exact over the whole stream, or with ``lateness``
    only over rows at most that far behind the newest event time."""
    if lateness is None:
        return failed.dropDuplicates(["seq"])
    return failed.withWatermark("event_time", lateness).dropDuplicates(["seq", "event_time"])


def failed_window_counts(logins: DataFrame, size: str = "10 minutes",
                         lateness: str | None = None) -> DataFrame:
    """Streaming failed-login counts per (user, window); with ``lateness``, rows further behind
    the newest event time are dropped and their state is freed."""
    failed = distinct_failed(logins.where(is_failed("login_status")), lateness)
    return (failed.groupBy(F.window("event_time", size).alias("w"), F.col("user_id"))
            .agg(F.count(F.lit(1)).alias("failed_count"))
            .select("user_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "failed_count"))


def start_fraud_alerts(logins: DataFrame, root: str, once: bool = True,
                       lateness: str | None = None) -> StreamingQuery:
    """Start the alert job: every micro-batch writes its updated window counts (with the
    alert record, key = user id, value = alert text) under ``<root>/counts``."""
    counts = failed_window_counts(logins, lateness=lateness)
    stored = MergedTable(logins.sparkSession, f"{root}/counts", WINDOW_KEYS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        records = batch.withColumn("key", F.col("user_id")).withColumn("value", alert_text("failed_count"))
        stored.write(records, batch_id)

    return _start(counts, sink, f"{root}/checkpoint", "update", once)


def alert_table(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """The alert table: the latest count of every (user, window) over the threshold."""
    counts = MergedTable(spark, f"{root}/counts", WINDOW_KEYS).rows(f"{WINDOW_COUNTS}, value string")
    return (counts.where(F.col("failed_count") > threshold)
            .select("user_id", "window_start", "window_end", "failed_count",
                    F.col("value").alias("alert")))


def fraud_alerts_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the continuous alert job over ``login_events`` to the end of the input and
    return the alert table; rerunning with the same ``root`` resumes from its checkpoint."""
    root = root or work_dir(spark, "fraud_alerts_stream")
    run_to_end(start_fraud_alerts(read_stream(spark, base_dir, "login_events"), root))
    return alert_table(spark, root)


def window_counts_in_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The live (user, window) failed counts held in a running alert job's state."""
    operators = (spark.read.format("state-metadata").load(checkpoint)
                 .where("operatorName = 'stateStoreSave'").select("operatorId").distinct().collect())
    if len(operators) != 1:
        raise ValueError(f"{len(operators)} aggregations hold state under {checkpoint}, not one")
    state = (spark.read.format("statestore").option("operatorId", operators[0][0]).load(checkpoint))
    window = next(f.name for f in state.schema["key"].dataType if f.dataType.typeName() == "struct")
    count = state.schema["value"].dataType.fieldNames()[0]
    return state.select(F.col("key.user_id").alias("user_id"),
                        F.col(f"key.{window}.start").alias("window_start"),
                        F.col(f"key.{window}.end").alias("window_end"),
                        F.col(f"value.{count}").cast("long").alias("failed_count"))


def read_window_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the alert job over ``login_events`` and read the window counts its state
    store holds."""
    root = root or work_dir(spark, "read_window_counts")
    run_to_end(start_fraud_alerts(read_stream(spark, base_dir, "login_events"), root))
    return window_counts_in_state(spark, f"{root}/checkpoint")


def start_hopping_stats(logins: DataFrame, root: str, once: bool = True, lateness: str = HOPPING_LATENESS) -> StreamingQuery:
    """Start the hopping statistics job. Each micro-batch adds the logins that no earlier one held to their slots
    under ``<root>/stats``; those of the last ``lateness`` are kept under ``<root>/logins`` to tell copies."""
    spark = logins.sparkSession
    held = Arrivals(spark, f"{root}/logins", lateness)
    stored = MergedTable(spark, f"{root}/stats", ["day", *SLOT_KEYS], ("day",))
    rows = logins.select(
        "seq", "event_time", "user_id", status_is("login_status", "FAILED").alias("failed"),
        status_is("login_status", "SUCCESS").alias("succeeded"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh, _ = held.add(batch, batch_id, held.newest(batch_id))
        if fresh.isEmpty():
            return
        counts = (fresh.groupBy("user_id", F.window("event_time", HOPPING_ADVANCE).alias("w"))
                  .agg(F.count_if("failed").alias("fail_count"), F.count_if("succeeded").alias("success_count"))
                  .select(utc_date("w.start").alias("day"), "user_id", F.col("w.start").alias("slot_start"),
                          "fail_count", "success_count"))
        before = stored.before(batch_id)
        if before is not None:  # only the days of the batch are read
            before = before.where(F.col("day").isin(days_of(fresh, "event_time"))).select(
                F.col("user_id").alias("user"), F.col("slot_start").alias("slot"),
                F.col("fail_count").alias("failed_before"), F.col("success_count").alias("succeeded_before"))
            total = lambda now, earlier: (F.col(now) + F.coalesce(earlier, F.lit(0))).alias(now)
            counts = counts.join(before, F.col("user_id").eqNullSafe(F.col("user")) & (F.col("slot_start") == F.col("slot")), "left").select(
                "day", *SLOT_KEYS, total("fail_count", "failed_before"), total("success_count", "succeeded_before"))
        stored.write(counts, batch_id)

    return _start(rows, sink, f"{root}/checkpoint", "append", once)


def hopping_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest counts of every (user, window)."""
    slots = MergedTable(spark, f"{root}/stats", ["day", *SLOT_KEYS], ("day",)).rows(
        "day date, user_id string, slot_start timestamp, fail_count long, success_count long")
    return (slots.groupBy("user_id", hopping_window("slot_start", HOPPING_SIZE, HOPPING_ADVANCE).alias("w"))
            .agg(F.sum("fail_count").alias("fail_count"), F.sum("success_count").alias("success_count"))
            .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "fail_count", "success_count"))


def hopping_stats_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the hopping statistics job over ``login_events`` and return its results table."""
    root = root or work_dir(spark, "hopping_stats_stream")
    run_to_end(start_hopping_stats(read_stream(spark, base_dir, "login_events"), root))
    return hopping_table(spark, root)


RAW_KEYS = ["key", "window_start"]


def raw_window_counts(log: DataFrame, topic: str = "login-events", size: str = "10 minutes") -> DataFrame:
    """Streaming counts per message key and window of the raw messages whose bytes contain the
    failure text, each message once."""
    kept = (log.where((F.col("topic") == topic) & value_contains() & F.col("key").isNotNull())
            .dropDuplicates(list(MESSAGE_KEY)))
    return (kept.groupBy(F.window("timestamp", size).alias("w"), F.col("key"))
            .agg(F.count(F.lit(1)).alias("failed_count"))
            .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failed_count"))


def start_raw_alerts(log: DataFrame, root: str, once: bool = True, threshold: int = THRESHOLD) -> StreamingQuery:
    """Start the alert job over raw messages: updated counts go to ``<root>/counts``, those over the
    threshold with their alert text."""
    stored = MergedTable(log.sparkSession, f"{root}/counts", RAW_KEYS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        alert = F.when(F.col("failed_count") > threshold, alert_text("failed_count"))
        stored.write(batch.withColumn("alert", alert), batch_id)

    return _start(raw_window_counts(log), sink, f"{root}/checkpoint", "update", once)


def raw_count_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest count of every (key, window), with its alert if it has one."""
    return MergedTable(spark, f"{root}/counts", RAW_KEYS).rows(
        "key binary, window_start timestamp, window_end timestamp, failed_count long, alert string").select(
        *RAW_KEYS, "window_end", "failed_count", "alert")


def raw_fraud_alerts_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the alert job over the raw messages of ``topic_log`` and return its counts."""
    root = root or work_dir(spark, "raw_fraud_alerts_stream")
    run_to_end(start_raw_alerts(read_stream(spark, base_dir, "topic_log"), root))
    return raw_count_table(spark, root)


def start_current_activity(logins: DataFrame, root: str, retention: str = RETENTION, size: str = "10 minutes",
                           once: bool = True) -> StreamingQuery:
    """Keep the failed logins of each user and window under ``<root>/counts`` for as long as the window ends
    less than ``retention`` before the newest failed login; state and stored counts of older ones go."""
    # A login may be a window older than the end of its window.
    failed = (logins.where(is_failed("login_status")).withWatermark("event_time", f"{retention} {size}")
              .dropDuplicates(["seq", "event_time"]))
    counts = (failed.groupBy(F.window("event_time", size).alias("w"), "user_id")
              .agg(F.count(F.lit(1)).alias("failed_count"), F.max("event_time").alias("last_failed"))
              .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "failed_count", "last_failed"))
    stored = MergedTable(logins.sparkSession, f"{root}/counts", WINDOW_KEYS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("last_failed")).first()[0]
        stored.write(batch, batch_id, _held(F.lit(newest), retention))

    return _start(counts, sink, f"{root}/checkpoint", "update", once)


def _held(newest: Column, retention: str) -> Column:
    """Whether a window is still held when the newest failed login was at ``newest`` (none: it is)."""
    return F.coalesce(F.col("window_end") > newest - F.expr(f"INTERVAL {retention}"), F.lit(True))


def current_activity(spark: SparkSession, root: str, retention: str = RETENTION) -> DataFrame:
    """Per user with a held window: ``held_windows`` and the failed logins in them, ``current_failed``."""
    counts = MergedTable(spark, f"{root}/counts", WINDOW_KEYS).rows(f"{WINDOW_COUNTS}, last_failed timestamp")
    newest = counts.agg(F.max("last_failed").alias("newest"))  # one row
    return (counts.join(F.broadcast(newest)).where(_held(F.col("newest"), retention)).groupBy("user_id")
            .agg(F.count("*").alias("held_windows"), F.sum("failed_count").alias("current_failed")))


def current_fraud_activity(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the retained counts over ``login_events`` to the end and return each user's current ones."""
    root = root or work_dir(spark, "current_fraud_activity")
    run_to_end(start_current_activity(read_stream(spark, base_dir, "login_events"), root))
    return current_activity(spark, root)
