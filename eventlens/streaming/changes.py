"""Emit-changes window counts on a stream: one output row per failed login.

A streaming aggregate publishes one updated count per key and micro-batch; publishing
every intermediate count (6, 7, 8 for eight failures) needs per-row output. Each
micro-batch ranks its failed logins per (user, window) in ``seq`` order with the
blocked running count, adds the window's total from earlier batches (a stored table of
counts per window), appends the rows, and stores the new totals of the windows it touched.
Both writes are keyed by the batch id, so a replayed batch overwrites its own output.
Everything runs as Spark SQL; copies of a message are dropped by ``seq`` over the whole stream before the batch
is handed over, so every failed login is counted once however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.columns import utc_date
from eventlens.operators.fraud import with_window
from eventlens.operators.scans import running_count
from eventlens.session import work_dir
from eventlens.sources.merged import MergedTable
from eventlens.sources.sinks import days_of, write_batch
from eventlens.streaming.alerts import distinct_failed
from eventlens.streaming.backlog import catch_up

KEYS = ["user_id", "window_start"]
COLUMNS = ["seq", "user_id", "window_start", "window_end", "running_count"]


def start_count_changes(logins: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Append every running count to ``<root>/count_changes``; per-window totals are
    kept in ``<root>/counts``."""
    spark = logins.sparkSession
    stored_counts = MergedTable(spark, f"{root}/counts", ["day", *KEYS], ("day",))
    failed = (distinct_failed(logins.where(F.col("login_status") == F.lit("FAILED")))
              .select("seq", "user_id", "event_time"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The batch is read by several jobs below; keep it instead of re-running the
        # micro-batch plan (scan and deduplication state) for each of them.
        batch = batch.persist()
        if batch.count() == 0:
            batch.unpersist()
            return
        previous = stored_counts.before(batch_id)
        ranked = running_count(with_window(batch), KEYS, "seq", "_n")
        if previous is not None:  # only the days of the batch are read
            previous = previous.where(F.col("day").isin(days_of(batch, "event_time"))).select(*KEYS, "count")
            ranked = ranked.join(previous.withColumnRenamed("count", "_before"), KEYS, "left")
        else:
            ranked = ranked.withColumn("_before", F.lit(None).cast("long"))
        rows = ranked.withColumn("running_count",
                                 (F.col("_n") + F.coalesce("_before", F.lit(0))).cast("long"))
        write_batch(rows.select(*COLUMNS), f"{root}/count_changes", batch_id)
        written = spark.read.parquet(f"{root}/count_changes/batch_id={int(batch_id)}")
        totals = written.groupBy(*KEYS).agg(F.max("running_count").alias("count"))
        stored_counts.write(totals.withColumn("day", utc_date("window_start")), batch_id)
        batch.unpersist()

    writer = failed.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def count_changes_table(spark: SparkSession, root: str) -> DataFrame:
    """All running counts the job has appended."""
    return spark.read.parquet(f"{root}/count_changes").select(*COLUMNS)


def count_changes_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the emit-changes count over ``login_events`` read as a stream."""
    root = root or work_dir(spark, "count_changes_stream")
    catch_up(spark, base_dir, "login_events", lambda rows: start_count_changes(rows, root))
    return count_changes_table(spark, root)
