"""Tables from changelogs: latest value per key, validity ranges and as-of joins.

A changelog holds one row per change of a key, ordered by ``seq``; a change whose
values are all null deletes the key. Two views of it are useful:

- the current table: the change with the highest ``seq`` per key, deletions removed;
- validity ranges: each version valid from its ``event_time`` until the next change of
  the key, so that an event joins the version current at its own time and later
  changes never rewrite earlier results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scans import carry_forward_by
from eventlens.sources.tables import distinct_by


def all_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def latest_by_key(changelog: DataFrame, key: str, value_cols: list[str],
                  seq: str = "seq", time_col: str = "event_time",
                  deletion: Column | None = None) -> DataFrame:
    """The current table: per key the change with the highest ``seq``; keys whose
    winning change is a deletion are absent. Output: key, values, ``updated_at``."""
    deletion = deletion if deletion is not None else all_null(*value_cols)
    marked = changelog.withColumn("_deleted", deletion)
    payload = F.struct(*[F.col(c) for c in value_cols], F.col(time_col).alias("updated_at"),
                       F.col("_deleted"))
    winners = (marked.groupBy(key).agg(F.max_by(payload, F.col(seq)).alias("_w"))
               .select(key, "_w.*"))
    return winners.where(~F.col("_deleted")).drop("_deleted")


def validity_ranges(changelog: DataFrame, key: str, value_cols: list[str],
                    seq: str = "seq", time_col: str = "event_time",
                    deletion: Column | None = None, dedupe: bool = True) -> DataFrame:
    """One row per non-deletion change with ``valid_from`` (its own time) and
    ``valid_to`` (the time of the next change of the key, deletion or not; null when
    none). Changes of a key are ordered by time, then ``seq``. A change followed by one
    at the same time keeps an empty range, so ranges of a key never overlap."""
    deletion = deletion if deletion is not None else all_null(*value_cols)
    rows = distinct_by(changelog, seq) if dedupe else changelog
    order = Window.partitionBy(key).orderBy(F.col(time_col), F.col(seq))
    ranged = (rows.withColumn("_deleted", deletion)
              .withColumn("valid_to", F.lead(time_col).over(order))
              .withColumn("valid_from", F.col(time_col)))
    return (ranged.where(~F.col("_deleted"))
            .select(seq, key, *value_cols, "valid_from", "valid_to"))


# Width of the time buckets that split a key in :func:`as_of_lookup`.
BUCKET_MICROS = 60_000_000


def valid_at(versions: DataFrame, at: Column, prefix: str) -> Column:
    """Condition: the version (columns named ``<prefix>valid_from/valid_to``) is valid
    at the instant ``at``: valid_from <= at < valid_to, with an open end when null."""
    vf, vt = F.col(f"{prefix}valid_from"), F.col(f"{prefix}valid_to")
    return (vf <= at) & (vt.isNull() | (at < vt))


def as_of_join(events: DataFrame, versions: DataFrame, event_key: str, version_key: str,
               at: Column, how: str = "left", columns: list[str] | None = None,
               prefix: str = "v_") -> DataFrame:
    """Join each event to the version of its key valid at ``at`` (an event column).

    Version columns enter with ``prefix``; ``columns`` chooses which version value
    columns to keep (unprefixed in the output). Keys compare as exact text and a null
    key matches nothing. Spark broadcasts the versions when their bytes are under the session's
    threshold. For larger version tables, where an event would meet every version of its key,
    use :func:`as_of_lookup`.
    """
    keep = columns if columns is not None else [
        c for c in versions.columns if c not in (version_key, "valid_from", "valid_to", "seq")]
    v = versions.select(F.col(version_key).alias(f"{prefix}key"),
                        *[F.col(c).alias(f"{prefix}{c}") for c in keep],
                        F.col("valid_from").alias(f"{prefix}valid_from"),
                        F.col("valid_to").alias(f"{prefix}valid_to"))
    cond = (F.col(event_key) == F.col(f"{prefix}key")) & valid_at(v, at, prefix)
    joined = events.join(v, cond, how)
    for c in keep:
        joined = joined.withColumnRenamed(f"{prefix}{c}", c)
    return joined.drop(f"{prefix}key", f"{prefix}valid_from", f"{prefix}valid_to")


def department_versions(changes: DataFrame) -> DataFrame:
    """Validity ranges of every department version."""
    return validity_ranges(changes, "department_id", ["department_name", "department_budget"])


def country_risk_versions(changes: DataFrame) -> DataFrame:
    """Validity ranges of every country risk version; a null risk level deletes."""
    return validity_ranges(changes, "country", ["risk_level"])


def latest_departments(changes: DataFrame) -> DataFrame:
    """The current department table: ``department_id, department_name,
    department_budget, updated_at``."""
    return latest_by_key(changes, "department_id", ["department_name", "department_budget"])


def latest_country_risks(changes: DataFrame) -> DataFrame:
    """The current country risk table: ``country, risk_level, updated_at``."""
    return latest_by_key(changes, "country", ["risk_level"])


def as_of_lookup(events: DataFrame, versions: DataFrame, key: str, at: Column,
                 value_cols: list[str], time_col: str = "event_time", seq: str = "seq",
                 bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Each event with the values of the latest version of its key at or before ``at``
    (versions at the same time ordered by ``seq``); nulls when there is none.

    Built as a union of events and versions, ordered per key by time, with the version
    values carried forward in time-bucket blocks: no event is paired with more than the
    one version it takes, and a key with a huge number of events or versions is spread
    over its buckets. Use it where the version table is too large to broadcast.
    """
    payload = F.struct(*[F.col(c) for c in value_cols])
    ev = (events.withColumn("_t", at).withColumn("_kind", F.lit(1))
          .withColumn("_vseq", F.lit(None).cast("long")))
    vr = versions.select(F.col(key), F.col(time_col).alias("_t"), F.lit(0).alias("_kind"),
                         F.col(seq).cast("long").alias("_vseq"), payload.alias("_v"))
    both = ev.unionByName(vr, allowMissingColumns=True)
    carried = carry_forward_by(both, [key],
                               F.floor(F.unix_micros(F.col("_t")) / F.lit(bucket_micros)),
                               ["_t", "_kind", "_vseq"], ["_v"], inclusive=True, suffix="_c")
    return (carried.where(F.col("_kind") == 1)
            .select(*events.columns, *[F.col(f"_v_c.{c}").alias(c) for c in value_cols]))
