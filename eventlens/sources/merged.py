"""A keyed table that a stream keeps up to date by writing only the rows that changed.

Every batch adds one part with its changed rows; the newest part that holds a key has its row. Each time
``FAN`` parts of one size class have gathered, they are merged into one of the next. So a row is
written again only a few times, whatever the number of batches, and a reader meets few parts.
A manifest per batch lists the parts of the table as that batch left it.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FAN = 8   # parts of a size class that are merged into one
KEEP = 5  # batches whose state stays readable


class MergedTable:
    """The table under ``path``, with one row per value of ``keys``. Parts are split by those of the keys in
    ``partition_by``, so that a filter on them reads only what it needs.

    A batch that is written again replaces its own part and manifest, so replays change nothing. Each
    instance removes the parts and manifests that it wrote itself once they are out of use for
    ``KEEP`` batches.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], partition_by: tuple[str, ...] = ()):
        self.spark, self.path, self.keys, self.partition_by = spark, path.rstrip("/"), keys, partition_by
        self.made: dict[str, int] = {}  # folders and manifests of this run, and the last batch that used each

    def _file(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def batches(self) -> list[int]:
        """The batches whose manifests exist, in order."""
        files, folder = self._file("manifests")
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def _parts(self, batch_id: int) -> list[dict]:
        """The parts of the table before ``batch_id``, oldest first."""
        earlier = [n for n in self.batches() if n < batch_id]
        if not earlier:
            return []
        files, path = self._file(f"manifests/{earlier[-1]}.json")
        stream = files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _list(self, parts: list[dict], batch_id: int) -> None:
        """The manifest of ``batch_id``: complete under its name, or not there."""
        files, draft = self._file(f"manifests/{batch_id}.draft")
        stream = files.create(draft, True)
        stream.write(bytearray(json.dumps(parts).encode()))
        stream.close()
        target = self._file(f"manifests/{batch_id}.json")[1]
        if files.exists(target):  # an earlier attempt of this batch
            files.delete(target, False)
        if not files.rename(draft, target):
            raise OSError(f"could not write the manifest of batch {batch_id} under {self.path}")

    def _rows(self, parts: list[dict]) -> DataFrame | None:
        if not parts:
            return None
        read = [self.spark.read.parquet(f"{self.path}/{part['folder']}") for part in parts]
        if len(read) == 1:
            return read[0]
        columns = read[-1].columns
        rows = reduce(DataFrame.unionByName, [df.withColumn("part_number", F.lit(n)) for n, df in enumerate(read)])
        newest = F.max_by(F.struct(*[c for c in columns if c not in self.keys]), "part_number")
        return rows.groupBy(*self.keys).agg(newest.alias("newest_row")).select(
            *[c if c in self.keys else f"newest_row.{c}" for c in columns])

    def before(self, batch_id: int) -> DataFrame | None:
        """The table as the last batch before ``batch_id`` left it, or None when it never was written."""
        return self._rows(self._parts(batch_id))

    def newest(self) -> DataFrame | None:
        """The table as last written, or None when it never was."""
        return self.before(1 << 63)

    def rows(self, schema: str) -> DataFrame:
        """The table as last written; without rows, under ``schema``, when it never was."""
        table = self.newest()
        return self.spark.createDataFrame([], schema) if table is None else table

    def _write(self, rows: DataFrame, folder: str, level: int, batch_id: int) -> dict:
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{self.path}/{folder}")
        self.made[folder] = batch_id
        return {"folder": folder, "level": level}

    def write(self, changed: DataFrame, batch_id: int, keep: Column | None = None) -> DataFrame:
        """Add the rows that a batch changed, at most one per key, and return them as stored.

        Older rows for which ``keep`` is false leave the table when their part is merged; a reader that
        must not see them before applies the same condition.
        """
        added = self._write(changed, f"parts/{batch_id}", 0, batch_id)
        parts, level = [*self._parts(batch_id), added], 0
        while sum(part["level"] == level for part in parts) >= FAN:
            merged = self._rows([part for part in parts if part["level"] == level])
            merged = merged if keep is None else merged.where(keep)
            level += 1
            parts = [*[part for part in parts if part["level"] >= level],
                     self._write(merged, f"parts/{batch_id}-{level}", level, batch_id)]
        self._list(parts, batch_id)
        self._remove_unused(parts, batch_id)
        return self.spark.read.parquet(f"{self.path}/{added['folder']}")

    def _remove_unused(self, parts: list[dict], batch_id: int) -> None:
        self.made[f"manifests/{batch_id}.json"] = batch_id
        self.made |= {part["folder"]: batch_id for part in parts if part["folder"] in self.made}
        for name in [name for name, last in self.made.items() if last <= batch_id - KEEP]:
            files, path = self._file(name)
            files.delete(path, True)
            del self.made[name]
