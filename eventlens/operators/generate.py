"""Reproducible synthetic datasets and backtest inputs.

Every random choice is a hash of the seed and the row's identity (user id, slot,
position), so the same seed gives the same rows on any number of partitions and after
any task retry. Rows are produced with ``explode(sequence(...))`` on the executors.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import epoch_ms, int_draw, unit_draw, uuid_text
from eventlens.sources.tables import distinct_by

# Country codes the generator draws from, and those rated HIGH risk.
COUNTRIES = ("USA", "IN", "UK", "BR", "CA", "FR", "DE", "CN", "RU", "NG")
HIGH_RISK_COUNTRIES = ("RU", "CN", "NG")
# Department ids the generator draws from.
DEPARTMENTS = ("HR", "ENG", "SALES", "MARKETING", "FINANCE")
# Login devices and statuses the generator draws from.
DEVICES = ("CORPORATE_DEVICE", "PERSONAL_MOBILE", "UNKNOWN_IPA", "TABLET")
LOGIN_STATUSES = ("SUCCESS", "FAILED")
# Name pattern suffix and budget of a seeded department.
DEPARTMENT_SUFFIX = " Department"
DEPARTMENT_BUDGET = 1000000.0
# Probability that a login slot is a burst of failed logins, and the burst length.
BURST_PROBABILITY = 0.01
BURST_SIZE = 6
# Address prefixes of ordinary logins, of bursts, and the address of injected failures.
LOGIN_IP_PREFIX = "10.0.0."
BURST_IP_PREFIX = "192.168.1."
INJECTED_IP = "10.0.0.99"

MONTH_MS = 30 * 86_400_000


def _pick(options: tuple[str, ...], *parts) -> F.Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]),
                        (int_draw(len(options), *parts) + 1).cast("int"))


def seed_country_risks(user_events: DataFrame) -> DataFrame:
    """The country risk dimension from the countries in user records (exact text):
    HIGH for the high-risk codes, LOW for every other country."""
    countries = user_events.where(F.col("country").isNotNull()).select("country").distinct()
    return countries.withColumn(
        "risk_level", F.when(F.col("country").isin(*HIGH_RISK_COUNTRIES), "HIGH").otherwise("LOW"))


def seed_departments(user_events: DataFrame) -> DataFrame:
    """The department dimension from the department ids in user records."""
    ids = user_events.where(F.col("department_id").isNotNull()).select("department_id").distinct()
    return ids.select("department_id",
                      F.concat(F.col("department_id"), F.lit(DEPARTMENT_SUFFIX)).alias("department_name"),
                      F.lit(DEPARTMENT_BUDGET).alias("department_budget"))


def generate_users(spark: SparkSession, n: int, seed: int = 42,
                   start_ms: int = 1_740_787_200_000) -> DataFrame:
    """``n`` users with uniform country and department, salary uniform in
    [40000, 140000), status ACTIVE, names and emails numbered from 0."""
    s = F.lit(seed)
    rows = spark.range(n).withColumnRenamed("id", "i")
    return rows.select(
        uuid_text(s, F.lit("user"), "i").alias("user_id"),
        F.concat(F.lit("User_"), F.col("i")).alias("name"),
        F.concat(F.lit("user"), F.col("i"), F.lit("@example.com")).alias("email"),
        _pick(COUNTRIES, s, F.lit("country"), "i").alias("country"),
        _pick(DEPARTMENTS, s, F.lit("department"), "i").alias("department_id"),
        (F.lit(40000.0) + unit_draw(s, F.lit("salary"), "i") * 100000.0).alias("salary"),
        F.lit("ACTIVE").alias("status"),
        (F.lit(start_ms) + int_draw(MONTH_MS, s, F.lit("created"), "i")).cast("long")
        .alias("created_timestamp"))


def generate_logins(users: DataFrame, seed: int = 42, start_ms: int = 1_740_787_200_000,
                    span_ms: int = MONTH_MS) -> DataFrame:
    """Logins for every distinct ``user_id``: 1 to 3 slots per user; a slot is a burst
    of failed logins with probability :data:`BURST_PROBABILITY`, otherwise one login
    with uniform status and device. Times are spread over ``span_ms`` from
    ``start_ms``; burst logins are one millisecond apart."""
    s = F.lit(seed)
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    slots = (ids.withColumn("_slots", (int_draw(3, s, F.lit("slots"), "user_id") + 1).cast("int"))
             .withColumn("slot", F.explode(F.sequence(F.lit(1), F.col("_slots")))))
    burst = unit_draw(s, F.lit("burst"), "user_id", "slot") < F.lit(BURST_PROBABILITY)
    staged = (slots.withColumn("_burst", burst)
              .withColumn("k", F.explode(F.when(F.col("_burst"),
                                                F.sequence(F.lit(0), F.lit(BURST_SIZE - 1)))
                                         .otherwise(F.array(F.lit(0))))))
    octet = int_draw(255, s, F.lit("ip"), "user_id", "slot", "k").cast("string")
    base = F.lit(start_ms) + int_draw(span_ms, s, F.lit("time"), "user_id", "slot")
    return staged.select(
        uuid_text(s, F.lit("login"), "user_id", "slot", "k").alias("login_id"),
        "user_id",
        F.when(F.col("_burst"), F.lit("FAILED"))
        .otherwise(_pick(LOGIN_STATUSES, s, F.lit("status"), "user_id", "slot")).alias("login_status"),
        F.when(F.col("_burst"), F.lit("UNKNOWN_IPA"))
        .otherwise(_pick(DEVICES, s, F.lit("device"), "user_id", "slot")).alias("device"),
        F.when(F.col("_burst"), F.concat(F.lit(BURST_IP_PREFIX), octet))
        .otherwise(F.concat(F.lit(LOGIN_IP_PREFIX), octet)).alias("ip"),
        (base + F.col("k")).cast("long").alias("login_time"))


def inject_failed_bursts(logins: DataFrame, targets: DataFrame, n: int = BURST_SIZE,
                         at: str = "2025-03-15 12:00:00") -> DataFrame:
    """All logins (copies once) marked ``injected = false``, plus ``n`` FAILED logins
    at the UTC instant ``at`` for every distinct target ``user_id``, marked
    ``injected = true``."""
    at_ms = int(datetime.fromisoformat(at).replace(tzinfo=timezone.utc).timestamp() * 1000)
    t = F.timestamp_millis(F.lit(at_ms))
    cols = ["login_id", "user_id", "login_status", "device", "ip", "login_time", "event_time"]
    originals = distinct_by(logins, "seq", cols=cols).select(*cols, F.lit(False).alias("injected"))
    ids = targets.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    injected = (ids.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n))))
                .select(uuid_text(F.lit("injected"), F.lit(at), "user_id", "k").alias("login_id"),
                        "user_id", F.lit("FAILED").alias("login_status"),
                        F.lit("UNKNOWN_IPA").alias("device"), F.lit(INJECTED_IP).alias("ip"),
                        epoch_ms(t).alias("login_time"), t.alias("event_time"),
                        F.lit(True).alias("injected")))
    return originals.unionByName(injected)
