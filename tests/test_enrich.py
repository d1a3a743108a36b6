"""As-of joins, the interval join and the high-risk filter on hand-built rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from eventlens import schemas
from eventlens.operators import changelog, enrich

T0 = datetime(2024, 1, 1)


def at(minutes=0, seconds=0):
    return T0 + timedelta(minutes=minutes, seconds=seconds)


def user_rows(spark, rows):
    """rows: (seq, user, country, dept, salary, status, time)."""
    full = [(u, f"name{s}", "e", c, d, sal, st, 0, t, s) for s, u, c, d, sal, st, t in rows]
    return spark.createDataFrame(full, schemas.USER_EVENTS)


def login_rows(spark, rows):
    """rows: (seq, user, status, device, time)."""
    full = [(f"l{s}", u, st, dev, "10.0.0.1", 0, t, s, 0) for s, u, st, dev, t in rows]
    return spark.createDataFrame(full, schemas.LOGIN_EVENTS)


def test_as_of_join_sees_the_version_of_its_own_time(spark):
    changes = spark.createDataFrame([
        ("ENG", "Eng", 1.0, at(0), 1), ("ENG", "Eng", 2.0, at(10), 2),
        ("ENG", None, None, at(20), 3), ("ENG", "Eng", 4.0, at(20), 4),
        ("ENG", "Eng", 2.0, at(10), 2)], schemas.DEPARTMENT_CHANGES)
    versions = changelog.department_versions(changes)
    users = user_rows(spark, [(1, "a", "UK", "ENG", 1.0, "ACTIVE", at(5)),
                              (2, "b", "UK", "ENG", 1.0, "ACTIVE", at(10)),
                              (3, "c", "UK", "ENG", 1.0, "ACTIVE", at(25)),
                              (4, "d", "UK", "LEGAL", 1.0, "ACTIVE", at(25)),
                              (5, "e", "UK", "eng", 1.0, "ACTIVE", at(25)),
                              (6, "f", "UK", None, 1.0, "ACTIVE", at(25))])
    left = {r.seq: r.department_budget for r in enrich.user_department(users, versions).collect()}
    assert left == {1: 1.0, 2: 2.0, 3: 4.0, 4: None, 5: None, 6: None}
    inner = {r.seq for r in enrich.user_department_inner(users, versions).collect()}
    assert inner == {1, 2, 3}


def test_deleted_department_gives_nulls_until_recreated(spark):
    changes = spark.createDataFrame([
        ("HR", "HR", 1.0, at(0), 1), ("HR", None, None, at(20), 2)], schemas.DEPARTMENT_CHANGES)
    versions = changelog.department_versions(changes)
    users = user_rows(spark, [(1, "a", "UK", "HR", 1.0, "ACTIVE", at(25))])
    assert enrich.user_department(users, versions).collect()[0].department_name is None
    assert changelog.latest_departments(changes).count() == 0


def test_interval_join_bounds_are_inclusive(spark):
    logins = login_rows(spark, [(1, "a", "FAILED", "TABLET", at(100))])
    users = user_rows(spark, [(10, "a", "RU", "HR", 1.0, "ACTIVE", at(39)),
                              (11, "a", "RU", "HR", 1.0, "ACTIVE", at(40)),
                              (12, "a", "RU", "HR", 1.0, "DELETED", at(160)),
                              (13, "a", "RU", "HR", 1.0, "ACTIVE", at(161)),
                              (14, "b", "RU", "HR", 1.0, "ACTIVE", at(100))])
    pairs = enrich.interval_join_logins_users(logins, users)
    assert sorted(r.user_seq for r in pairs.collect()) == [11, 12]


def test_activity_needs_a_risk_row_and_filter_is_strict(spark):
    risks = spark.createDataFrame([("RU", "HIGH", at(0), 1), ("UK", "LOW", at(0), 2)],
                                  schemas.COUNTRY_RISK_CHANGES)
    versions = changelog.country_risk_versions(risks)
    logins = login_rows(spark, [(1, "a", "FAILED", "TABLET", at(10)),
                                (2, "b", "FAILED", "TABLET", at(10)),
                                (3, "c", "FAILED", "CORPORATE_DEVICE", at(10)),
                                (4, "d", "failed", "TABLET", at(10)),
                                (5, "e", "FAILED", "TABLET", at(10)),
                                (6, "f", "FAILED", None, at(10))])
    users = user_rows(spark, [(11, "a", "RU", "HR", 100000.5, "ACTIVE", at(10)),
                              (12, "b", "RU", "HR", 100000.0, "ACTIVE", at(10)),
                              (13, "c", "RU", "HR", 200000.0, "ACTIVE", at(10)),
                              (14, "d", "RU", "HR", 200000.0, "ACTIVE", at(10)),
                              (15, "e", "ZZ", "HR", 200000.0, "ACTIVE", at(10)),
                              (16, "f", "RU", "HR", 200000.0, "ACTIVE", at(10))])
    activity = enrich.user_activity_stream(logins, users, versions)
    assert sorted(r.user_id for r in activity.collect()) == ["a", "b", "c", "d", "f"]
    kept = enrich.high_risk_activity(activity).collect()
    assert [r.user_id for r in kept] == ["a"]


def test_alert_profile_is_latest_event_before_window_end(spark):
    alerts = spark.createDataFrame([("a", at(0), at(10), 6)],
                                   "user_id string, window_start timestamp, window_end timestamp, failed_count long")
    users = user_rows(spark, [(1, "a", "RU", "HR", 1.0, "ACTIVE", at(2)),
                              (3, "a", "UK", "HR", 1.0, "ACTIVE", at(5)),
                              (2, "a", "CN", "HR", 1.0, "ACTIVE", at(5)),
                              (4, "a", "NG", "HR", 1.0, "ACTIVE", at(10))])
    risks = spark.createDataFrame([("UK", "LOW", at(0), 1), ("UK", "HIGH", at(10), 2)],
                                  schemas.COUNTRY_RISK_CHANGES)
    out = enrich.alerts_with_profile(alerts, users, changelog.country_risk_versions(risks)).collect()
    assert [(r.country, r.risk_level) for r in out] == [("UK", "HIGH")]
