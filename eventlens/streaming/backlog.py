"""Catching up with a backlog in limited batches, in the order of its rows.

Spark's file source takes files as they were last written, which for a table written at once is no order at
all. Jobs that count or rank by ``seq`` would then see later rows first, or would have to take the whole backlog
in one batch. Here the files are admitted by the range of ``seq`` that they hold: a job runs until it has read the
next few, and goes on from its checkpoint with those after them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens import schemas
from eventlens.sources.sinks import write_table
from eventlens.sources.tables import read_stream, table_path
from eventlens.streaming.alerts import run_to_end

FILES_PER_BATCH = 64


def file_groups(spark: SparkSession, path: str, order: str = "seq", files: int = FILES_PER_BATCH) -> list[list[str]]:
    """The names of the files under ``path`` in groups of ``files``, by rising ``order``.

    Files whose ranges overlap stay in one group, so that no group holds a row of an earlier place than one
    before it. Only that column is read, and one row per file reaches the caller.
    """
    ranges = (spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("name"))
              .agg(F.min(order).alias("least"), F.max(order).alias("greatest")).orderBy("least", "name").collect())
    groups, reached = [], None
    for file in ranges:
        if groups and (len(groups[-1]) < files or file.least <= reached):
            groups[-1].append(file.name)
        else:
            groups.append([file.name])
        reached = file.greatest if reached is None else max(reached, file.greatest)
    return groups


def catch_up(spark: SparkSession, base_dir: str, name: str, start: Callable[[DataFrame], StreamingQuery],
             order: str = "seq", files: int = FILES_PER_BATCH) -> None:
    """Run the job that ``start`` makes of a stream over the table ``name``, a batch for every few files.

    What the job's checkpoint has already read is passed over, so a stopped run goes on where it was.
    """
    path = table_path(base_dir, name)
    groups = file_groups(spark, path, order, files)
    if len(groups) < 2:
        return run_to_end(start(read_stream(spark, base_dir, name)))
    for group in groups:
        only = f"{path}/{{{','.join(group)}}}"
        run_to_end(start(spark.readStream.schema(schemas.TABLES[name]).parquet(only)))


def write_in_order(rows: DataFrame, base_dir: str, name: str, pieces: int, order: str = "seq") -> None:
    """Write ``rows`` as the table ``name`` in about ``pieces`` files that don't overlap in ``order``, so that
    :func:`catch_up` can take them apart."""
    write_table(rows.repartitionByRange(pieces, order), table_path(base_dir, name))
