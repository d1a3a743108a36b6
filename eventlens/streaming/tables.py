"""Tables kept current from streams: departments from their changelog, users from
their command log.

- The department table is a streaming aggregate: per key, the change with the highest
  ``seq`` (a deletion included, as a marker). Spark's state store holds the table; each
  micro-batch rewrites the sink with the whole current table (complete mode), so a
  replayed batch leaves the same content and a restart resumes from the checkpoint.
- The user table needs commands applied one by one, in ``seq`` order, against the table
  as it stood before the batch. Each micro-batch folds its commands with the stored rows of
  the ids that it names, appends the accepted changes to the changelog and adds the rows that
  they leave to the table; both writes are keyed by the batch id, so replaying a batch
  overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators import users
from eventlens.schemas import USER_EVENTS
from eventlens.operators.changelog import all_null
from eventlens.session import work_dir
from eventlens.sources.merged import MergedTable
from eventlens.sources.sinks import Snapshots, write_batch
from eventlens.sources.tables import read_stream
from eventlens.streaming.alerts import run_to_end
from eventlens.streaming.backlog import catch_up

DEPARTMENT_VALUES = ["department_name", "department_budget"]
USER_TABLE = USER_EVENTS[0:8]


def department_state(changes: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest change per department id, deletions marked."""
    latest = F.max_by(F.struct(*[F.col(c) for c in DEPARTMENT_VALUES],
                               F.col("event_time").alias("updated_at"),
                               all_null(*DEPARTMENT_VALUES).alias("deleted")), F.col("seq"))
    return (changes.groupBy("department_id").agg(latest.alias("_w"))
            .select("department_id", "_w.*"))


def start_department_table(changes: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Write the current department table after every micro-batch to
    ``<root>/departments/batch_id=<n>``; the newest batch is the table."""
    departments = Snapshots(changes.sparkSession, f"{root}/departments")

    def sink(batch: DataFrame, batch_id: int) -> None:
        departments.write(batch.where(~F.col("deleted")).drop("deleted"), batch_id)

    writer = (department_state(changes).writeStream.outputMode("complete").foreachBatch(sink)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def department_table(spark: SparkSession, root: str) -> DataFrame:
    """The department table as the newest micro-batch left it."""
    snap = Snapshots(spark, f"{root}/departments").newest()
    columns = ["department_id", "department_name", "department_budget", "updated_at"]
    if snap is None:
        return spark.createDataFrame(
            [], "department_id string, department_name string, department_budget double, "
                "updated_at timestamp")
    return snap.select(*columns)


def department_table_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Maintain the department table from ``department_changes`` read as a stream."""
    root = root or work_dir(spark, "department_table_stream")
    run_to_end(start_department_table(read_stream(spark, base_dir, "department_changes"), root))
    return department_table(spark, root)


def start_current_users(commands: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Apply each micro-batch of commands in ``seq`` order to the stored user table.

    ``<root>/users`` holds the table (with deletion markers and the ``seq`` of each id's last
    change, see :func:`eventlens.operators.users.merge_changes`), of which a batch writes only the
    rows that it changed; ``<root>/changelog/batch_id=<n>`` holds the batch's accepted changes.
    """
    spark = commands.sparkSession
    stored = MergedTable(spark, f"{root}/users", ["user_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.count() == 0:
            batch.unpersist()
            return
        previous = stored.before(batch_id)
        live = None
        if previous is not None:
            # Only ids the batch names can change; the fold starts from their rows alone.
            touched = batch.select("user_id").where(F.col("user_id").isNotNull()).distinct()
            live = users.live_rows(previous).join(touched, "user_id", "left_semi")
        decided = users.fold_commands(batch, snapshot=live)
        write_batch(users.changes_from_decided(decided, keep_time=True), f"{root}/changelog",
                    batch_id)
        changes = spark.read.parquet(f"{root}/changelog/batch_id={int(batch_id)}")
        stored.write(users.merge_changes(None, changes), batch_id)
        batch.unpersist()

    writer = (commands.writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def current_users_table(spark: SparkSession, root: str) -> DataFrame:
    """The live rows of the user table as last written."""
    snap = MergedTable(spark, f"{root}/users", ["user_id"]).newest()
    if snap is None:
        return spark.createDataFrame([], USER_TABLE)
    return users.live_rows(snap)


def current_users_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Maintain the current users table from ``user_commands`` read as a stream."""
    root = root or work_dir(spark, "current_users_stream")
    catch_up(spark, base_dir, "user_commands", lambda rows: start_current_users(rows, root))
    return current_users_table(spark, root)
