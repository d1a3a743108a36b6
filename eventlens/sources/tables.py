"""Typed readers for the stored tables, in batch and as streams.

A table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of files). Readers
always declare the schema, so a scan reads only the columns and row groups a plan asks
for (column pruning and filter pushdown reach the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _stream_path(base_dir: str, name: str) -> str:
    """The table as a pattern that matches only itself, be it one file or a folder of files."""
    return f"{table_path(base_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one of the known tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_user_stream(spark: SparkSession, base_dir: str, streaming: bool = False) -> DataFrame:
    """``user_events`` read with the seven-field user stream schema (no
    ``created_timestamp``), in batch or as a stream."""
    if streaming:
        return spark.readStream.schema(schemas.USER_STREAM).parquet(_stream_path(base_dir, "user_events"))
    return spark.read.schema(schemas.USER_STREAM).parquet(table_path(base_dir, "user_events"))


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the table ``<base_dir>/<name>.parquet``, a file or a folder of files,
    from the start."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(base_dir, name))


def read_stream_folder(spark: SparkSession, folder: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing folder where files of table ``name`` arrive; each
    new file is read once, from the earliest, in the order files appear."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: str,
               streaming: bool = True) -> DataFrame:
    """The message log straight from Kafka, in the same shape as the stored ``topic_log``.

    Needs the Spark Kafka connector on the classpath. Reads from the earliest offsets so
    a new job replays the whole log; a checkpointed job resumes where it stopped.
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topics)
          .option("startingOffsets", "earliest")
          .load())
    return df.select("key", "value", "topic", "partition", "offset", "timestamp")


def distinct_by(df: DataFrame, *keys: str, cols: list[str] | None = None) -> DataFrame:
    """One row per key, where rows sharing the key are copies of one message.

    Copies are equal in every column, so this is a plain ``distinct`` over the key and
    the columns a caller needs (``cols``; all columns by default). That runs as a hash
    aggregate that combines copies map-side before the shuffle, and projecting first
    keeps unused columns out of the shuffle.
    """
    if cols is not None:
        wanted = list(dict.fromkeys([*keys, *cols]))
        df = df.select(*wanted)
    return df.distinct()
