"""Continuous ingestion of the message log into typed per-topic tables.

The stream reads the log from its earliest message, drops repeated messages by their
(topic, partition, offset) identity with exact streaming deduplication, and decodes
each micro-batch: every message lands in ``messages``, readable records also in the
typed table of their topic, unreadable ones in ``quarantine``. All three are written
under ``batch_id=<n>``, so replaying a batch after a failure overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.session import work_dir
from eventlens.sources import log as logio
from eventlens.sources.sinks import write_batch
from eventlens.sources.tables import read_stream, read_table
from eventlens.streaming.alerts import run_to_end

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "schema_id", "subject",
                   "version", "record", "error", "raw"]


def start_ingest(log: DataFrame, schema_fields: DataFrame, root: str,
                 once: bool = True) -> StreamingQuery:
    """Start decoding the log stream into ``<root>/messages``, ``<root>/topics/<topic>``
    and ``<root>/quarantine``."""
    spark = log.sparkSession
    topics = logio.topic_types(schema_fields)
    unique = log.dropDuplicates(["topic", "partition", "offset"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(logio.decode_records(batch, schema_fields), f"{root}/messages", batch_id)
        decoded = spark.read.parquet(f"{root}/messages/batch_id={int(batch_id)}")
        for topic, fields in topics.items():
            write_batch(logio.typed_records(decoded, topic, fields), f"{root}/topics/{topic}", batch_id)
        write_batch(decoded.where(F.col("error").isNotNull()), f"{root}/quarantine", batch_id)

    writer = (unique.writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def ingested_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message the ingestion job has written, decoded."""
    return spark.read.parquet(f"{root}/messages").select(*MESSAGE_COLUMNS)


def topic_log_ingest_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Ingest ``topic_log`` read as a stream and return the decoded messages."""
    root = root or work_dir(spark, "topic_log_ingest_stream")
    run_to_end(start_ingest(read_stream(spark, base_dir, "topic_log"),
                            read_table(spark, base_dir, "schema_fields"), root))
    return ingested_messages(spark, root)
