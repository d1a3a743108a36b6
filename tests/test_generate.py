"""Generated logins: reproducible, with the documented rates; injected bursts alert."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.operators import fraud, generate


def test_rates_and_reproducibility(spark):
    users = generate.generate_users(spark, 120_000, seed=5)
    logins = generate.generate_logins(users, seed=11)
    n = logins.count()
    assert abs(n / 120_000 - 2.1) / 2.1 < 0.01
    failed = logins.where(F.col("login_status") == "FAILED").count() / n
    assert abs(failed - 0.529) < 0.005
    bursts = (logins.where(F.col("ip").startswith("192.168.1.")).select("user_id").distinct().count()
              / 120_000)
    assert abs(bursts - 0.0199) < 0.0015
    assert logins.select("login_id").distinct().count() == n
    again = generate.generate_logins(users.repartition(3), seed=11)
    assert logins.exceptAll(again).count() == 0 and again.exceptAll(logins).count() == 0


def test_injected_bursts_alert_for_every_target(spark, sf0001):
    from eventlens.sources.tables import read_table
    logins = read_table(spark, sf0001, "login_events")
    targets = read_table(spark, sf0001, "user_events").select("user_id").distinct()
    out = generate.inject_failed_bursts(logins, targets, at="2025-03-15 12:00:00")
    per_target = out.where("injected").groupBy("user_id").count()
    assert per_target.where("count != 6").count() == 0
    assert per_target.count() == targets.count()
    injected_ids = out.where("injected").select("login_id")
    assert injected_ids.distinct().count() == injected_ids.count()
    assert injected_ids.join(logins.select("login_id"), "login_id").count() == 0
    alerts = fraud.fraud_alerts(out, dedupe=False).where(
        F.col("window_start") == F.lit("2025-03-15 12:00:00").cast("timestamp"))
    assert alerts.select("user_id").distinct().join(targets, "user_id").count() == targets.count()


def test_seeded_dimensions(spark):
    users = spark.createDataFrame([("RU", "ENG"), ("ru", None), (None, "eng"), ("ZZ", "ENG")],
                                  "country string, department_id string")
    risks = {r.country: r.risk_level for r in generate.seed_country_risks(users).collect()}
    assert risks == {"RU": "HIGH", "ru": "LOW", "ZZ": "LOW"}
    depts = {r.department_id: r.department_name for r in generate.seed_departments(users).collect()}
    assert depts == {"ENG": "ENG Department", "eng": "eng Department"}


def test_generated_users_do_not_depend_on_partitioning(spark):
    a = generate.generate_users(spark, 5_000, seed=9)
    b = generate.generate_users(spark, 5_000, seed=9).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    salaries = a.agg(F.min("salary"), F.max("salary")).collect()[0]
    assert 40000 <= salaries[0] and salaries[1] < 140000
    assert a.select("country").distinct().count() == len(generate.COUNTRIES)
