"""What a stream has brought so far, in a stored table.

Spark's own state for dropping copies and joining streams costs a lookup per row, and by default it has to fit in
the executors' memory. Here a micro-batch meets the rows of earlier ones in ordinary joins, which spill to disk,
so a whole backlog can come in one batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.merged import MergedTable

KEYS = ["seq", "event_time"]


class Arrivals:
    """The rows of one stream under ``path``, each once. A row more than ``lateness`` behind the newest ones of earlier
    batches is dropped; stored rows are of use for as long as that and ``partners`` later, and then go."""

    def __init__(self, spark: SparkSession, path: str, lateness: str, partners: str = "0 hours"):
        self.table, self.lateness, self.partners = MergedTable(spark, path, KEYS), lateness, partners

    def newest(self, batch_id: int) -> datetime | None:
        """The greatest event time before ``batch_id``, None without any."""
        earlier = self.table.before(batch_id)
        return None if earlier is None else earlier.agg(F.max("event_time")).first()[0]

    def add(self, batch: DataFrame, batch_id: int, newest: datetime | None) -> tuple[DataFrame, DataFrame | None]:
        """Store what is new in ``batch``; return these rows, and the earlier ones that are still of use."""
        fresh, earlier, kept = batch.where(F.col("event_time").isNotNull()).dropDuplicates(KEYS), self.table.before(batch_id), None
        if newest is not None:
            since = F.lit(newest) - F.expr(f"INTERVAL {self.lateness}")
            kept = F.col("event_time") >= since - F.expr(f"INTERVAL {self.partners}")
            fresh = fresh.where(F.col("event_time") >= since)
        if earlier is not None:
            earlier = earlier if kept is None else earlier.where(kept)
            known = earlier.select(F.col("seq").alias("known_seq"), F.col("event_time").alias("known_time"))
            fresh = fresh.join(known, F.col("seq").eqNullSafe(F.col("known_seq"))
                               & (F.col("event_time") == F.col("known_time")), "left_anti")
        return self.table.write(fresh, batch_id, kept), earlier
