"""How window counts grew: the state of the alert job after every batch, kept readable.

The job counts failed logins per user and window and appends, for each batch, the windows whose count the batch
raised, with the greatest ``seq`` read so far. The last row of every window up to a batch is the job's state then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.columns import is_failed
from eventlens.session import work_dir
from eventlens.sources.sinks import write_batch
from eventlens.sources.tables import read_table
from eventlens.streaming.alerts import distinct_failed
from eventlens.streaming.backlog import catch_up, write_in_order

BATCHES = 6
COLUMNS = ["batch", "through_seq", "user_id", "window_start", "window_end", "failed_count"]
ROWS = "through_seq long, user_id string, window_start timestamp, window_end timestamp, failed_count long, batch_id long"


def start_count_history(logins: DataFrame, root: str, size: str = "10 minutes", once: bool = True) -> StreamingQuery:
    """Append the counts that each batch raises to ``<root>/history``. Rows must arrive by rising ``seq``."""
    failed = distinct_failed(logins.where(is_failed("login_status")).select("seq", "user_id", "event_time"))
    # One more group follows the greatest seq of all logins, failed or not.
    progress = logins.select("seq", F.lit(None).cast("string").alias("user_id"), F.lit(0).cast("timestamp").alias("event_time"))
    counts = (failed.withColumn("counted", F.lit(True)).unionByName(progress.withColumn("counted", F.lit(False)))
              .groupBy("counted", F.window("event_time", size).alias("w"), "user_id")
              .agg(F.count(F.lit(1)).alias("failed_count"), F.max("seq").alias("greatest")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        through = batch.where(~F.col("counted")).select("greatest").first()
        if through is not None:
            write_batch(batch.where("counted").select(
                F.lit(through[0]).alias("through_seq"), "user_id", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "failed_count"), f"{root}/history", batch_id)
        batch.unpersist()

    writer = (counts.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def count_history(spark: SparkSession, root: str) -> DataFrame:
    """All rows that the job has appended, with the ``batch`` that added each."""
    return spark.read.schema(ROWS).parquet(f"{root}/history").withColumnRenamed("batch_id", "batch").select(*COLUMNS)


def counts_after(history: DataFrame, batch: int) -> DataFrame:
    """Every window's count as it stood after ``batch``."""
    return (history.where(F.col("batch") <= batch).groupBy("user_id", "window_start", "window_end")
            .agg(F.max_by("failed_count", "batch").alias("failed_count")))


def window_count_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the job over ``login_events`` in several batches of rising ``seq`` and return its history."""
    root = root or work_dir(spark, "window_count_history")
    columns = read_table(spark, base_dir, "login_events").select("seq", "user_id", "login_status", "event_time")
    write_in_order(columns, f"{root}/in_order", "login_events", BATCHES)
    catch_up(spark, f"{root}/in_order", "login_events", lambda logins: start_count_history(logins, root), files=1)
    return count_history(spark, root)
