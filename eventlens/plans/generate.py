"""Dimension seeding, synthetic logins and the alert backtest over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import fraud, generate
from eventlens.sources.tables import read_table

BACKTEST_INSTANT = "2025-03-15 12:00:00"


def seed_country_risks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country risk rows for every country in the user records."""
    return generate.seed_country_risks(read_table(spark, base_dir, "user_events"))


def seed_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department rows for every department id in the user records."""
    return generate.seed_departments(read_table(spark, base_dir, "user_events"))


def generate_logins(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Synthetic logins for the users of the user records."""
    return generate.generate_logins(read_table(spark, base_dir, "user_events"), seed)


def inject_failed_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The logins plus six injected FAILED logins per user of the user records."""
    return generate.inject_failed_bursts(read_table(spark, base_dir, "login_events"),
                                         read_table(spark, base_dir, "user_events"),
                                         at=BACKTEST_INSTANT)


def backtest_fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert rule over logins with injected bursts, each alert flagged when its
    user is a target; every target must alert in the window of the injection."""
    targets = read_table(spark, base_dir, "user_events").select("user_id").distinct()
    logins = generate.inject_failed_bursts(read_table(spark, base_dir, "login_events"), targets,
                                           at=BACKTEST_INSTANT)
    alerts = fraud.fraud_alerts(logins, dedupe=False)
    flagged = targets.select(F.col("user_id").alias("_t"), F.lit(True).alias("_is_target"))
    return (alerts.join(flagged, alerts["user_id"] == flagged["_t"], "left")
            .select("user_id", "window_start", "window_end", "failed_count", "alert",
                    F.coalesce("_is_target", F.lit(False)).alias("is_target")))
