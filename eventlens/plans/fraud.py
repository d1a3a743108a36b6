"""Fraud jobs over a folder of tables: alerts, window counts and per-user activity.

Each job takes a session and the folder holding the tables and returns a DataFrame.
Jobs whose result is published (the alert sink) write it under a fresh folder of the
session's checkpoint directory and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import fraud
from eventlens.sources.published import default_place, publish
from eventlens.sources.sinks import alert_records
from eventlens.sources.tables import read_table


def fraud_alerts(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """Alerts for more than 5 failed logins per user in a 10-minute window, published as
    keyed alert records (key = user id, value = alert text) and as the table ``fraud_alerts``;
    a rerun replaces both."""
    logins = read_table(spark, base_dir, "login_events")
    alerts = fraud.fraud_alerts(logins)
    place = place or default_place(spark, base_dir)
    stored = publish(spark, alerts, place, "fraud_alerts")
    publish(spark, alert_records(stored), place, "alert_records")
    return stored


def failed_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """All logins whose status is exactly FAILED, copies once, all columns."""
    logins = read_table(spark, base_dir, "login_events")
    return fraud.failed_logins(logins)


def tumbling_failed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed logins per user in every 10-minute window holding at least one."""
    return fraud.tumbling_failed_counts(read_table(spark, base_dir, "login_events"))


def count_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running per-window failed count after each failed login."""
    return fraud.count_changes(read_table(spark, base_dir, "login_events"))


def fraud_alert_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alert update: failed logins that lift their window's count above 5."""
    return fraud.fraud_alert_updates(read_table(spark, base_dir, "login_events"))


def flag_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed logins marked late when their window had closed in their log partition."""
    flagged = fraud.flag_late(read_table(spark, base_dir, "login_events"))
    return flagged.select("seq", "user_id", "topic_partition", "event_time", "window_start",
                          "is_late")


def fraud_alerts_no_grace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts counting only failed logins that arrived before their window closed."""
    return fraud.fraud_alerts_no_grace(read_table(spark, base_dir, "login_events"))


def fraud_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total failed logins per user over all windows, zero for users without any."""
    logins = read_table(spark, base_dir, "login_events")
    users = read_table(spark, base_dir, "user_events")
    return fraud.fraud_activity(logins, users)


def lifetime_failed_over_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with more than 5 failed logins over the whole input."""
    return fraud.lifetime_failed_over_threshold(read_table(spark, base_dir, "login_events"))


def ip_failed_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses with more than 5 failed logins in a window and the accounts they hit."""
    return fraud.ip_failed_bursts(read_table(spark, base_dir, "login_events"))


def peek_alerts(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first n alert messages as plain text, as a viewer of the alert topic shows them."""
    return fraud.first_alert_messages(read_table(spark, base_dir, "login_events"), n)


def account_takeovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful logins that follow a burst of failed ones on the same account."""
    return fraud.account_takeovers(read_table(spark, base_dir, "login_events"))


def attack_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud alerts linked through shared source addresses into campaigns."""
    return fraud.attack_campaigns(read_table(spark, base_dir, "login_events"))
