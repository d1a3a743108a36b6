"""User-table jobs: the command fold, the current table, lookups and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import changelog, enrich, fraud, users
from eventlens.session import work_dir
from eventlens.sources.published import default_place, publish
from eventlens.sources.sinks import materialize, write_table
from eventlens.sources.tables import distinct_by, read_table


def write_changelog(spark: SparkSession, base_dir: str, job: str,
                    quarantine: bool = False) -> DataFrame:
    """Fold the commands once and write the changelog (with each change's command time)
    under a new folder, and with ``quarantine`` the decisions and the refused commands
    too; returns the written changelog. Later steps read it instead of folding again."""
    commands = read_table(spark, base_dir, "user_commands")
    root = work_dir(spark, job)
    # The decisions feed two ordered scans; writing them once keeps the first fold from
    # being computed again for the second.
    decided = materialize(spark, users.fold_commands(commands), f"{root}/decided")
    if quarantine:
        write_table(decided.where(~F.col("accepted")).select("seq", "op", "user_id", "reason"),
                    f"{root}/rejections")
    return materialize(spark, users.changes_from_decided(decided, keep_time=True),
                       f"{root}/changelog")


def user_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One full-row change event per accepted command, written as an append-only
    changelog table; refused commands go to the quarantine table beside it."""
    return write_changelog(spark, base_dir, "user_changelog", quarantine=True).select(
        *users.CHANGELOG_COLUMNS)


def user_command_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commands the user service refuses, each with one reason, in a quarantine table."""
    refused = users.user_command_rejections(read_table(spark, base_dir, "user_commands"))
    return materialize(spark, refused, f"{work_dir(spark, 'user_command_rejections')}/rejections")


def current_users(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """The user table after all commands, published as ``users``: every change merged by user
    id, deleted users left out. A rerun over the same commands leaves the same table."""
    changes = write_changelog(spark, base_dir, "current_users")
    return publish(spark, users.live_rows(users.merge_changes(None, changes)),
                   place or default_place(spark, base_dir), "users")


def count_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of users in the current user table."""
    return users.count_rows(current_users(spark, base_dir))


def user_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest profile of every account seen in logins, or not found."""
    logins = read_table(spark, base_dir, "login_events")
    return users.lookup_users(logins.select("user_id"), read_table(spark, base_dir, "user_events"))


def validate_user_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """User records checked against the user record schema: valid rows go to a typed
    users table, rejected rows with their reasons to a quarantine table."""
    records = distinct_by(read_table(spark, base_dir, "user_events"), "seq")
    root = work_dir(spark, "validate_user_records")
    checked = materialize(spark, users.validate_records(records), f"{root}/checked")
    write_table(checked.where("valid").drop("reasons", "valid"), f"{root}/users")
    write_table(checked.where("NOT valid"), f"{root}/quarantine")
    return checked.select("seq", "user_id", "valid", "reasons")


def fraud_activity_current_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total failed logins of every user in the current user table, zero when none."""
    current = current_users(spark, base_dir).select("user_id")
    failed = fraud.failed_logins(read_table(spark, base_dir, "login_events"))
    totals = failed.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_failed"))
    return (current.join(totals, "user_id", "left")
            .select("user_id", F.coalesce("total_failed", F.lit(0)).cast("long").alias("total_failed")))


def command_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-risk activity over the changelog derived from commands: logins within an
    hour of a change, the country risk at the pair's time, then the high-risk filter."""
    changes = write_changelog(spark, base_dir, "command_user_activity")
    pairs = enrich.login_user_pairs(read_table(spark, base_dir, "login_events"), changes,
                                    user_seq="command_seq")
    versions = changelog.country_risk_versions(read_table(spark, base_dir, "country_risk_changes"))
    activity = enrich.user_activity(pairs, versions, user_seq="command_seq")
    return enrich.high_risk_activity(activity)


def user_fraud_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: latest profile, total failed logins, alert windows, worst window."""
    profiles = users.latest_user_records(read_table(spark, base_dir, "user_events"))
    stats = fraud.user_window_stats(read_table(spark, base_dir, "login_events"))
    zero = F.lit(0).cast("long")
    return (profiles.join(stats, "user_id", "left")
            .select("user_id", "name", "country", "department_id", "salary", "status",
                    F.coalesce("total_failed", zero).alias("total_failed"),
                    F.coalesce("alert_windows", zero).alias("alert_windows"),
                    F.coalesce("max_window_failed", zero).alias("max_window_failed")))
