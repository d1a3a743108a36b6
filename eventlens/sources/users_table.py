"""The relational users table: read and write it as Parquet snapshots or over JDBC.

A JDBC read is split into ``num_partitions`` parallel range queries on a numeric or
date column, so a large table is not pulled through one connection; writes go out per
task in batches. Parquet snapshots keep the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.schemas import USER_FIELDS

USERS_TABLE = "users"


def read_users(spark: SparkSession, location: str, table: str = USERS_TABLE,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int = 8,
               properties: dict | None = None) -> DataFrame:
    """The users table at ``location``: a ``jdbc:`` URL (with ``table``) or a Parquet path."""
    if location.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", location).option("dbtable", table)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        if partition_column is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                      .option("numPartitions", num_partitions))
        return reader.load().select(*USER_FIELDS)
    return spark.read.parquet(location).select(*USER_FIELDS)


def write_users(df: DataFrame, location: str, table: str = USERS_TABLE,
                properties: dict | None = None, batch_size: int = 10_000,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as the users table at ``location`` (``jdbc:`` URL or Parquet path).
    By default the target must not exist; ``mode="overwrite"`` replaces it on purpose."""
    rows = df.select(*USER_FIELDS)
    if location.startswith("jdbc:"):
        writer = (rows.write.format("jdbc").mode(mode).option("url", location)
                  .option("dbtable", table).option("batchsize", batch_size))
        for k, v in (properties or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    rows.write.mode(mode).parquet(location)
