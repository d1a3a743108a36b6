"""Derived tables published under a name, for later jobs to read.

A place is a folder that outlives the run. Publishing a table stores it whole beside its earlier
versions and readers take the newest complete one, so a rerun replaces the rows, a failed run
changes nothing, and a job still reading an earlier version can finish. Earlier versions stay
until their owner removes them.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import checkpoint_root
from eventlens.sources.sinks import Snapshots


def default_place(spark: SparkSession, base_dir: str) -> str:
    """The place for tables derived from those in ``base_dir``: the same for every run."""
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/eventlens/tables/{source}"


def publish(spark: SparkSession, df: DataFrame, place: str, name: str) -> DataFrame:
    """Store ``df`` as the table ``name`` of ``place`` and return the stored table."""
    table = Snapshots(spark, f"{place}/{name}")
    version = max([time.time_ns(), *(n + 1 for n in table.ids())])
    table.write(df, version)
    return table.before(version + 1)


def read_published(spark: SparkSession, place: str, name: str) -> DataFrame:
    """The table ``name`` of ``place`` as last published."""
    table = Snapshots(spark, f"{place}/{name}").newest()
    if table is None:
        raise LookupError(f"no table {name} has been published in {place}")
    return table
