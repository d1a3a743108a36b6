"""Sinks: keyed alert records, written tables and idempotent micro-batch output.

Batch jobs write each run into a new folder, so a rerun produces a complete new table
instead of adding rows to an old one; by default a writer refuses a target that already
exists rather than deleting it. Micro-batch sinks write each batch under
``batch_id=<n>`` of their own job folder and replace only that batch's folder, so a
batch replayed after a failure lands once; readers take the latest value per key across
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import utc_date


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path`` (by default ``path`` must not exist yet; pass
    ``mode="overwrite"`` to replace a table on purpose)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alerts as keyed text records: ``key`` = user id, ``value`` = alert text, with the
    window and count."""
    return alerts.select(F.col("user_id").alias("key"), F.col("alert").alias("value"),
                         "window_start", "window_end", "failed_count")


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key``/``value`` records to a Kafka topic (needs the Kafka connector)."""
    (records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under ``<path>/batch_id=<n>`` of a streaming job's own
    folder, replacing an earlier attempt of the same batch (idempotent on the batch id)."""
    (df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
     .partitionBy(*partition_by or []).parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}"))


class Snapshots:
    """A table stored whole under ``<path>/batch_id=<n>`` each time that it changes.

    The newest complete folder is the table, an empty one included; that no folder exists is the
    only sign that there is no table yet. Each instance removes those of its own snapshots that
    are more than ``keep`` behind its last, so that a long run keeps few copies.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 5):
        self.spark, self.path, self.keep = spark, path.rstrip("/"), keep
        self.written: list[int] = []

    def _folder(self, name: str = ""):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def ids(self) -> list[int]:
        """Numbers of the complete snapshots, in order."""
        files, folder = self._folder()
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return sorted(int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id=")
                      and files.exists(self._folder(f"{name}/_SUCCESS")[1]))

    def newest(self) -> DataFrame | None:
        """The table as last written, or None when it never was."""
        return self.before(1 << 63)

    def before(self, batch_id: int) -> DataFrame | None:
        """The table as the last batch before ``batch_id`` left it, or None when there is none."""
        earlier = [n for n in self.ids() if n < batch_id]
        return self.spark.read.parquet(f"{self.path}/batch_id={earlier[-1]}") if earlier else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)
        self.written = [n for n in self.written if n != batch_id] + [batch_id]
        while len(self.written) > self.keep:
            files, folder = self._folder(f"batch_id={self.written.pop(0)}")
            files.delete(folder, True)


def days_of(df: DataFrame, time_col: str) -> list:
    """The UTC days that ``time_col`` falls on."""
    return [r["day"] for r in df.select(utc_date(time_col).alias("day")).distinct().collect()]


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All micro-batches written by :func:`write_batch`, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Persist a derived table that later jobs read, and return the written table.

    Writing cuts the lineage: later jobs read the stored rows instead of recomputing
    the joins that made them. A rerun replaces the table.
    """
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)
