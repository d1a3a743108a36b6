"""Enrichment while the dimension tables still change.

Logins, user events, department changes and country risk changes all arrive as streams. A change may come
after events that it concerns: it is valid from its own time on, whatever was read first. So each event is
enriched as soon as it is read, with what is known then, and a change that comes later enriches again those
earlier rows of its department or country that are not older than itself. Both write changed rows only.

Waiting is bounded by event time. A change more than ``grace`` behind the newest one before it is stale and
ignored, so it never reaches further back; logins and user events wait for each other in stored tables until
both streams have passed them by ``grace``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.changelog import as_of_join, validity_ranges
from eventlens.operators.enrich import interval_join, is_high_risk, off_corporate_failure, paid_over
from eventlens.operators.scans import running_max_before
from eventlens.session import work_dir
from eventlens.sources.merged import MergedTable
from eventlens.sources.tables import read_stream, read_user_stream
from eventlens.streaming.activity import GRACE, WITHIN
from eventlens.streaming.alerts import run_to_end
from eventlens.streaming.arrivals import Arrivals


@dataclass(frozen=True)
class Derived:
    """A derived stream: the columns of its events, those that tell them apart, and the dimension whose
    ``values`` complete them by the column ``by``."""

    name: str
    keys: tuple[str, ...]
    columns: str
    dimension: str
    by: str
    values: str

    @property
    def events(self) -> list[str]:
        return [column.split()[0] for column in self.columns.split(", ")]

    @property
    def added(self) -> list[str]:
        return [column.split()[0] for column in self.values.split(", ")]


DEPARTMENTS = Derived(
    "user_department_stream", ("user_seq",),
    "user_seq long, user_id string, name string, department_id string, salary double, event_time timestamp",
    "department_changes", "department_id", "department_name string, department_budget double")
ACTIVITY = Derived(
    "user_activity_stream", ("login_seq", "user_seq"),
    "login_seq long, user_seq long, user_id string, login_id string, login_status string, device string, "
    "country string, salary double, event_time timestamp",
    "country_risk_changes", "country", "risk_level string")
HIGH_RISK = "filtered_user_activity"

COLUMNS = ["stream", "login_seq", "user_seq", "user_id", "login_id", "login_status", "device", "name", "country",
           "department_id", "salary", "department_name", "department_budget", "risk_level", "high_risk", "event_time"]


def changes_in_time(changes: DataFrame, grace: str = GRACE) -> DataFrame:
    """``changes`` (copies once) without those more than ``grace`` behind a change of lower ``seq``."""
    timed = running_max_before(changes.withColumn("table", F.lit(0)), ["table"], "seq", "event_time", "newest")
    late = F.col("event_time") < F.col("newest") - F.expr(f"INTERVAL {grace}")
    return timed.where(~F.coalesce(late, F.lit(False))).drop("table", "newest")


class _Updater:
    """Keeps one derived stream and its dimension's changes, both under ``root``."""

    def __init__(self, spark: SparkSession, root: str, derived: Derived, grace: str):
        self.derived, self.grace = derived, grace
        self.changes = MergedTable(spark, f"{root}/{derived.dimension}", ["seq"])
        self.rows = MergedTable(spark, f"{root}/{derived.name}", list(derived.keys))

    def update(self, batch: DataFrame, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store what the events ``rows`` and the changes in ``batch`` add or change, and return these rows."""
        d = self.derived
        arrived = self.changes.write(batch.where(F.col("kind") == d.dimension).dropDuplicates(["seq"])
                                     .select("seq", d.by, *d.added, "event_time"), batch_id)
        changes = changes_in_time(self.changes.before(batch_id + 1), self.grace)
        rows = rows.select(*d.events)
        earlier = self.rows.before(batch_id)
        if earlier is not None:
            since = (changes.join(arrived.select("seq"), "seq", "left_semi").groupBy(F.col(d.by).alias("changed"))
                     .agg(F.min("event_time").alias("since")))
            reached = earlier.join(since, (F.col(d.by) == F.col("changed")) & (F.col("event_time") >= F.col("since")),
                                   "left_semi")
            rows = rows.unionByName(reached.select(*d.events))
        versions = validity_ranges(changes, d.by, d.added, dedupe=False)
        return self.rows.write(as_of_join(rows.dropDuplicates(list(d.keys)), versions, d.by, d.by,
                                          F.col("event_time"), columns=d.added), batch_id)


class _Pairs:
    """Pairs every login with the user events of the same user within an hour, whichever comes first."""

    def __init__(self, spark: SparkSession, root: str, grace: str):
        self.logins, self.users = (Arrivals(spark, f"{root}/{name}", grace, WITHIN) for name in ("logins", "users"))

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The pairs that ``batch`` completes."""
        # The stream that lags behind says how long both are needed.
        newest = [side.newest(batch_id) for side in (self.logins, self.users)]
        newest = None if None in newest else min(newest)
        sides = []
        for side, kind, columns in (
                (self.logins, "login_events", ("login_seq", "user_id", "login_id", "login_status", "device", "login_time")),
                (self.users, "user_events", ("user_seq", "user_id", "country", "salary", "user_time"))):
            found = side.add(batch.where(F.col("kind") == kind).select("seq", *columns[1:-1], "event_time"), batch_id, newest)
            sides.append([rows if rows is None else rows.select("seq", *columns[1:-1], "event_time").toDF(*columns) for rows in found])
        (logins, earlier_logins), (users, earlier_users) = sides
        join = lambda l, u: interval_join(l, u, "user_id", "login_time", "user_time")
        pairs = join(logins, users if earlier_users is None else users.unionByName(earlier_users))
        if earlier_logins is not None:
            pairs = pairs.unionByName(join(earlier_logins, users))
        return pairs.withColumn("event_time", F.greatest("login_time", "user_time"))


def start_live_enrichment(logins: DataFrame, user_events: DataFrame, department_changes: DataFrame,
                          risk_changes: DataFrame, root: str, grace: str = GRACE, once: bool = True) -> StreamingQuery:
    """Keep the three derived tables under ``root`` up to date from four streams; see :func:`derived_table`."""
    spark = logins.sparkSession
    departments, activity = (_Updater(spark, root, derived, grace) for derived in (DEPARTMENTS, ACTIVITY))
    high_risk = MergedTable(spark, f"{root}/{HIGH_RISK}", list(ACTIVITY.keys))
    pairs = _Pairs(spark, root, grace)

    streams = {"login_events": logins, "user_events": user_events, DEPARTMENTS.dimension: department_changes,
               ACTIVITY.dimension: risk_changes}
    everything = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True),
                        [stream.withColumn("kind", F.lit(name)) for name, stream in streams.items()])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            users = batch.where(F.col("kind") == "user_events").withColumnRenamed("seq", "user_seq")
            departments.update(batch, users, batch_id)
            changed = activity.update(batch, pairs.of(batch, batch_id), batch_id)
            # A later change of the country's risk can turn these rows either way.
            high_risk.write(changed.where(paid_over() & off_corporate_failure()), batch_id)
        batch.unpersist()

    writer = everything.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def derived_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the derived tables as the job last left it: ``user_department_stream``, ``user_activity_stream``
    or ``filtered_user_activity``."""
    derived = DEPARTMENTS if name == DEPARTMENTS.name else ACTIVITY
    rows = MergedTable(spark, f"{root}/{name}", list(derived.keys)).rows(f"{derived.columns}, {derived.values}")
    if name == DEPARTMENTS.name:
        return rows
    return rows.where(is_high_risk() if name == HIGH_RISK else F.col("risk_level").isNotNull())


def live_enrichment(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the enrichment over the four tables read as streams and return the rows of its derived streams,
    with ``high_risk`` for activity that the filtered stream keeps."""
    root = root or work_dir(spark, "live_enrichment")
    run_to_end(start_live_enrichment(
        read_stream(spark, base_dir, "login_events"), read_user_stream(spark, base_dir, streaming=True),
        read_stream(spark, base_dir, "department_changes"), read_stream(spark, base_dir, "country_risk_changes"), root))
    activity = derived_table(spark, root, ACTIVITY.name).withColumn("high_risk", F.coalesce(is_high_risk(), F.lit(False)))
    rows = activity.withColumn("stream", F.lit("USER_ACTIVITY_STREAM")).unionByName(
        derived_table(spark, root, DEPARTMENTS.name).withColumn("stream", F.lit("USER_DEPARTMENT_STREAM")),
        allowMissingColumns=True)
    return rows.select(*COLUMNS)
