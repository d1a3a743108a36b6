"""The user table folded from an ordered command log.

Commands (create, update, delete) apply in ``seq`` order to a table that starts empty
or from a snapshot. Instead of replaying them one by one, the fold is expressed with
ordered scans per user id:

- Whether an id exists before a command depends only on the id's earlier valid creates
  and deletes: a create is accepted only when the id is absent and a delete only when
  it is present, and a refused one changes nothing, so the id exists exactly when the
  latest earlier valid create-or-delete is a create.
- Within the life an accepted create starts, ``name`` and ``salary`` carry forward as
  the last value an accepted command set (a create sets every field), and the other
  fields come from the create.

Both scans run as blocked scans (:mod:`eventlens.operators.scans`), so an id with an
enormous number of commands does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import epoch_ms, uuid_text
from eventlens.operators.scans import carry_forward
from eventlens.schemas import USER_FIELDS

OPS = ("create", "update", "delete")
# Fields a create must carry (the user id may be absent: the service assigns one).
CREATE_FIELDS = ("name", "email", "country", "department_id", "salary", "status")
TABLE_COLUMNS = list(USER_FIELDS)
CHANGELOG_COLUMNS = ["seq", "op", *USER_FIELDS]


def assigned_user_id(seq: str = "seq"):
    """The id given to a create without one: derived from its ``seq``, so the same
    command gets the same id on every run, restart and replay."""
    return uuid_text(F.lit("user-command"), F.col(seq))


def _classify(commands: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for f in CREATE_FIELDS:
        complete = complete & F.col(f).isNotNull()
    op = F.col("op")
    return (commands
            .withColumn("_is_create", F.coalesce(op == "create", F.lit(False)))
            .withColumn("_complete", complete)
            .withColumn("uid", F.when(F.col("_is_create") & F.col("user_id").isNull(),
                                      assigned_user_id()).otherwise(F.col("user_id")))
            .withColumn("_ev", F.when(F.col("_is_create") & F.col("_complete"), F.lit("C"))
                        .when(F.coalesce(op == "delete", F.lit(False)), F.lit("D"))))


def fold_commands(commands: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Decide every command and compute the row each accepted command leaves.

    Returns the commands with ``uid`` (given or assigned id), ``accepted``, ``reason``
    (for refused ones) and the full user row after the command. ``snapshot`` (the
    current table, columns as :data:`TABLE_COLUMNS`) enters as creates before all
    commands and keeps its timestamps.
    """
    cmds = commands.select("seq", "event_time", "op", "user_id", *CREATE_FIELDS) \
        .withColumn("_snap_ts", F.lit(None).cast("long"))
    if snapshot is not None:
        snap = snapshot.select(
            F.lit(-1).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("event_time"),
            F.lit("create").alias("op"), "user_id", *CREATE_FIELDS,
            F.col("created_timestamp").alias("_snap_ts"))
        cmds = snap.unionByName(cmds)
    c = _classify(cmds)
    c = carry_forward(c, ["uid"], "seq", ["_ev"], inclusive=False, suffix="_prev")
    exists = F.coalesce(F.col("_ev_prev") == "C", F.lit(False))
    op = F.col("op")
    reason = (F.when(~F.coalesce(op.isin(*OPS), F.lit(False)), F.lit("unknown_op"))
              .when(F.col("_is_create") & ~F.col("_complete"), F.lit("missing_field"))
              .when(F.col("_is_create") & exists, F.lit("duplicate_id"))
              .when(F.col("_is_create"), F.lit(None))
              .when(F.col("uid").isNull() | ~exists, F.lit("not_found")))
    decided = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return decided


def _rows_after(accepted: DataFrame) -> DataFrame:
    is_create = F.col("op") == "create"
    is_update = F.col("op") == "update"
    staged = (accepted
              .withColumn("_name", F.when(is_create | is_update, F.col("name")))
              .withColumn("_salary", F.when(is_create, F.col("salary"))
                          .when(is_update & (F.col("salary") > 0), F.col("salary")))
              .withColumn("_email", F.when(is_create, F.col("email")))
              .withColumn("_country", F.when(is_create, F.col("country")))
              .withColumn("_department_id", F.when(is_create, F.col("department_id")))
              .withColumn("_status", F.when(is_create, F.col("status")))
              .withColumn("_created", F.when(is_create, F.coalesce(F.col("_snap_ts"),
                                                                    epoch_ms("event_time")))))
    carried = carry_forward(staged, ["uid"], "seq",
                            ["_name", "_salary", "_email", "_country", "_department_id",
                             "_status", "_created"], inclusive=True, suffix="_c")
    is_delete = F.col("op") == "delete"
    return carried.select(
        "seq", "event_time", "op", F.col("uid").alias("user_id"),
        F.col("_name_c").alias("name"), F.col("_email_c").alias("email"),
        F.col("_country_c").alias("country"), F.col("_department_id_c").alias("department_id"),
        F.col("_salary_c").alias("salary"),
        F.when(is_delete, F.lit("DELETED")).otherwise(F.col("_status_c")).alias("status"),
        F.when(is_delete, epoch_ms("event_time")).otherwise(F.col("_created_c"))
        .cast("long").alias("created_timestamp"))


def user_changelog(commands: DataFrame, snapshot: DataFrame | None = None,
                   keep_time: bool = False) -> DataFrame:
    """One full-row change event per accepted command, in the shape
    ``seq, op, user_id, name, email, country, department_id, salary, status,
    created_timestamp`` (plus ``event_time`` with ``keep_time``)."""
    return changes_from_decided(fold_commands(commands, snapshot), keep_time)


def changes_from_decided(decided: DataFrame, keep_time: bool = False) -> DataFrame:
    """The changelog rows of folded commands (see :func:`fold_commands`); rows of a
    snapshot (negative ``seq``) are not changes and are left out."""
    rows = _rows_after(decided.where(F.col("accepted"))).where(F.col("seq") >= 0)
    cols = CHANGELOG_COLUMNS + (["event_time"] if keep_time else [])
    return rows.select(*cols)


def user_command_rejections(commands: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Refused commands with one reason each: ``seq, op, user_id, reason``."""
    decided = fold_commands(commands, snapshot)
    refused = decided.where(~F.col("accepted"))
    if snapshot is not None:
        refused = refused.where(F.col("seq") >= 0)
    return refused.select("seq", "op", "user_id", "reason")


def merge_changes(table: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge changelog rows into a stored table keyed by user id.

    The stored table keeps, per id, the ``seq`` of its latest change and a ``deleted``
    flag (deletions stay as markers), so merging the same changes again, or older ones,
    leaves it unchanged. Read the live rows with :func:`live_rows`.
    """
    incoming = changes.select(*CHANGELOG_COLUMNS).withColumn("deleted", F.col("op") == "delete")
    incoming = incoming.drop("op")
    rows = incoming if table is None else table.select(*incoming.columns).unionByName(incoming)
    payload = F.struct(*[F.col(c) for c in rows.columns])
    return (rows.groupBy("user_id").agg(F.max_by(payload, F.col("seq")).alias("_r"))
            .select("_r.*"))


def live_rows(table: DataFrame) -> DataFrame:
    """The users of a merged table (deletion markers removed)."""
    return table.where(~F.col("deleted")).select(*TABLE_COLUMNS)


def count_rows(table: DataFrame, name: str = "user_count") -> DataFrame:
    """A one-row count of the table."""
    return table.agg(F.count(F.lit(1)).cast("long").alias(name))


def latest_user_records(user_events: DataFrame) -> DataFrame:
    """Per user id, the user record with the highest ``seq``."""
    payload = F.struct(*[F.col(c) for c in USER_FIELDS])
    return (user_events.groupBy("user_id").agg(F.max_by(payload, F.col("seq")).alias("_u"))
            .select("_u.*"))


def lookup_users(ids: DataFrame, user_events: DataFrame) -> DataFrame:
    """Look up ids (column ``user_id``) against the latest user records; ``found`` is
    false when there is no record or the latest one is DELETED, and then the profile
    columns are null."""
    latest = latest_user_records(user_events).withColumnRenamed("user_id", "_uid")
    joined = ids.select("user_id").distinct().join(
        latest, F.col("user_id") == F.col("_uid"), "left")
    found = F.col("_uid").isNotNull() & F.coalesce(F.col("status") != "DELETED", F.lit(True))
    cols = [F.when(found, F.col(c)).alias(c) for c in USER_FIELDS[1:]]
    return joined.select("user_id", found.alias("found"), *cols)


def validate_records(df: DataFrame, required: tuple[str, ...] = USER_FIELDS,
                     key: str = "seq") -> DataFrame:
    """Add ``reasons`` (``missing:<field>`` for each null required field, in schema
    order; empty when valid) and ``valid``."""
    reasons = F.filter(F.array(*[F.when(F.col(f).isNull(), F.lit(f"missing:{f}"))
                                 for f in required]), lambda x: x.isNotNull())
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
