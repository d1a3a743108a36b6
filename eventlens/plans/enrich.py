"""Dimension tables and enrichment jobs over a folder of tables.

The department and country risk tables are maintained from their changelogs; user
events join the department version of their own time; logins pair with user events
within an hour and then take the country risk current at the pair's time. The derived
streams are written as tables that the later jobs read, as a streaming SQL engine's
persistent queries would publish them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import changelog, enrich, fraud, windows
from eventlens.session import work_dir
from eventlens.sources.published import default_place, publish, read_published
from eventlens.sources.sinks import materialize
from eventlens.sources.tables import read_table, read_user_stream


def latest_departments(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """The current department table, published as ``department_table``."""
    current = changelog.latest_departments(read_table(spark, base_dir, "department_changes"))
    return publish(spark, current, place or default_place(spark, base_dir), "department_table")


def latest_country_risks(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """The current country risk table, published as ``country_risk_table``."""
    current = changelog.latest_country_risks(read_table(spark, base_dir, "country_risk_changes"))
    return publish(spark, current, place or default_place(spark, base_dir), "country_risk_table")


def department_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity ranges of every department version."""
    return changelog.department_versions(read_table(spark, base_dir, "department_changes"))


def country_risk_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity ranges of every country risk version."""
    return changelog.country_risk_versions(read_table(spark, base_dir, "country_risk_changes"))


def _user_department(spark: SparkSession, base_dir: str) -> DataFrame:
    users = read_user_stream(spark, base_dir)
    versions = changelog.department_versions(read_table(spark, base_dir, "department_changes"))
    return enrich.user_department(users, versions)


def user_department_stream(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """Each user event with the department version current at its time (left join),
    published under this name."""
    return publish(spark, _user_department(spark, base_dir), place or default_place(spark, base_dir),
                   "user_department_stream")


def enriched_logins(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """Every login with its user's profile, department and country risk as they stood at that moment,
    published under this name."""
    rows = enrich.enriched_logins(
        read_table(spark, base_dir, "login_events"), read_table(spark, base_dir, "user_events"),
        changelog.department_versions(read_table(spark, base_dir, "department_changes")),
        changelog.country_risk_versions(read_table(spark, base_dir, "country_risk_changes")))
    return publish(spark, rows, place or default_place(spark, base_dir), "enriched_logins")


def user_department_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose department exists at the event's time, with its name and budget."""
    users = read_table(spark, base_dir, "user_events")
    versions = changelog.department_versions(read_table(spark, base_dir, "department_changes"))
    return enrich.user_department_inner(users, versions)


def user_country_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with the risk level of their country at the event's time (inner join)."""
    users = read_table(spark, base_dir, "user_events")
    versions = changelog.country_risk_versions(read_table(spark, base_dir, "country_risk_changes"))
    return enrich.user_country_risk(users, versions)


def interval_join_logins_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every login paired with every user event of the same user within one hour."""
    return enrich.interval_join_logins_users(read_table(spark, base_dir, "login_events"),
                                             read_table(spark, base_dir, "user_events"))


def _activity(spark: SparkSession, base_dir: str) -> DataFrame:
    versions = changelog.country_risk_versions(read_table(spark, base_dir, "country_risk_changes"))
    return enrich.user_activity_stream(read_table(spark, base_dir, "login_events"),
                                       read_table(spark, base_dir, "user_events"), versions)


def user_activity_stream(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """Logins joined to user events within an hour and to the country risk at the
    pair's time, published as the table that :func:`filtered_user_activity` reads."""
    return publish(spark, _activity(spark, base_dir), place or default_place(spark, base_dir),
                   "user_activity_stream")


def filtered_user_activity(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """High-risk activity, with the whole chain of derived tables published on the way:
    the two dimension tables, user_department_stream, user_activity_stream and the result.
    A rerun replaces them."""
    place = place or default_place(spark, base_dir)
    for build in (latest_departments, latest_country_risks, user_department_stream, user_activity_stream):
        build(spark, base_dir, place)
    activity = read_published(spark, place, "user_activity_stream")
    return publish(spark, enrich.high_risk_activity(activity), place, "filtered_user_activity")


def risk_level_daily_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily logins, failed logins and users per country risk level."""
    return enrich.daily_activity_by_risk(_activity(spark, base_dir))


def _enriched_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    # The alerts are small; writing them once keeps the profile lookup, which reads its
    # input twice, from aggregating the whole login log twice.
    alerts = materialize(spark, fraud.fraud_alerts(read_table(spark, base_dir, "login_events")),
                         f"{work_dir(spark, 'fraud_alerts_enriched')}/alerts")
    versions = changelog.country_risk_versions(read_table(spark, base_dir, "country_risk_changes"))
    return enrich.alerts_with_profile(alerts, read_table(spark, base_dir, "user_events"), versions)


def fraud_alerts_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each alert with the user's profile and country risk as of the window end."""
    return _enriched_alerts(spark, base_dir)


def high_risk_fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts of users whose country was HIGH risk when the window ended."""
    return _enriched_alerts(spark, base_dir).where(F.col("risk_level") == "HIGH")


def department_fraud_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert windows, alerted users and failed logins per department."""
    departments = changelog.latest_departments(read_table(spark, base_dir, "department_changes"))
    return enrich.department_alert_summary(_enriched_alerts(spark, base_dir), departments)


def hopping_login_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed and successful logins per user in 30-minute windows every 5 minutes."""
    return windows.hopping_login_stats(read_table(spark, base_dir, "login_events"))


def first_logins(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first n logins in arrival order."""
    return windows.first_rows(read_table(spark, base_dir, "login_events"), n)


def department_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed logins, alert windows and alerted users per day and department."""
    # The profile lookup reads its input twice; the counts are aggregated once.
    counts = materialize(spark, fraud.tumbling_failed_counts(read_table(spark, base_dir, "login_events")),
                         f"{work_dir(spark, 'department_activity_daily')}/counts")
    departments = changelog.latest_departments(read_table(spark, base_dir, "department_changes"))
    return enrich.department_activity_daily(counts, read_user_stream(spark, base_dir), departments)


def department_payroll(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount and payroll of every department against its budget."""
    departments = changelog.latest_departments(read_table(spark, base_dir, "department_changes"))
    return enrich.department_payroll(read_table(spark, base_dir, "user_events"), departments)
