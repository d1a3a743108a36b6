"""Alert windows, running counts and lateness on small hand-built logins."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.operators import fraud, scans, windows

T0 = datetime(2024, 1, 1)


def at(minutes=0, seconds=0, ms=0):
    return T0 + timedelta(minutes=minutes, seconds=seconds, milliseconds=ms)


def logins(spark, rows):
    """rows: (seq, user, status, time[, partition, device, ip])."""
    full = []
    for r in rows:
        seq, user, status, ts = r[:4]
        part = r[4] if len(r) > 4 else 0
        device = r[5] if len(r) > 5 else "UNKNOWN_IPA"
        ip = r[6] if len(r) > 6 else "10.0.0.1"
        full.append((f"l{seq}", user, status, device, ip, int(ts.timestamp() * 1000), ts, seq, part))
    return spark.createDataFrame(full, schemas.LOGIN_EVENTS)


def test_threshold_is_strictly_more_than_five(spark):
    five = [(i, "a", "FAILED", at(1, i)) for i in range(5)]
    six = [(10 + i, "b", "FAILED", at(1, i)) for i in range(6)]
    alerts = {r.user_id: r for r in fraud.fraud_alerts(logins(spark, five + six)).collect()}
    assert set(alerts) == {"b"}
    assert alerts["b"].failed_count == 6
    assert alerts["b"].alert == "FRAUD_ALERT - Failed Attempts: 6"


def test_window_boundary_splits_a_burst(spark):
    rows = ([(i, "a", "FAILED", at(9, 59, 999)) for i in range(3)]
            + [(10 + i, "a", "FAILED", at(10)) for i in range(3)])
    df = logins(spark, rows)
    assert fraud.fraud_alerts(df).count() == 0
    counts = sorted(r.failed_count for r in fraud.tumbling_failed_counts(df).collect())
    assert counts == [3, 3]


def test_status_must_be_exactly_failed_and_copies_count_once(spark):
    rows = [(i, "a", "FAILED", at(1)) for i in range(5)]
    rows += [(5, "a", "FAILED", at(1))]  # a copy of seq 5 ...
    rows += [(5, "a", "FAILED", at(1))]  # ... delivered twice
    rows += [(6, "a", "failed", at(1)), (7, "a", " FAILED", at(1)), (8, "a", None, at(1)),
             (9, "a", "SUCCESS", at(1), 0, "FAILED_READER")]
    df = logins(spark, rows)
    assert fraud.failed_logins(df).count() == 6
    assert [r.failed_count for r in fraud.fraud_alerts(df).collect()] == [6]


def test_updates_emit_every_count_above_threshold(spark):
    df = logins(spark, [(i, "a", "FAILED", at(2, i)) for i in range(8)])
    updates = sorted(r.failed_count for r in fraud.fraud_alert_updates(df).collect())
    assert updates == [6, 7, 8]
    assert [r.failed_count for r in fraud.fraud_alerts(df).collect()] == [8]


def test_flag_late_marks_only_rows_behind_a_closed_window(spark):
    arrivals = [at(1), at(8), at(5), at(10), at(9)]
    df = logins(spark, [(i, "a", "FAILED", t, 3) for i, t in enumerate(arrivals)])
    late = {r.event_time: r.is_late for r in fraud.flag_late(df).collect()}
    assert [late[t] for t in arrivals] == [False, False, False, False, True]


def test_lateness_is_per_partition(spark):
    df = logins(spark, [(0, "a", "FAILED", at(30), 1), (1, "b", "FAILED", at(1), 2)])
    assert not any(r.is_late for r in fraud.flag_late(df).collect())


def test_no_grace_alerts_drop_late_rows(spark):
    rows = [(i, "a", "FAILED", at(1, i)) for i in range(6)]
    rows += [(6, "b", "FAILED", at(25))]
    rows += [(7, "a", "FAILED", at(2))]
    df = logins(spark, rows)
    assert [r.failed_count for r in fraud.fraud_alerts(df).collect()] == [7]
    assert [r.failed_count for r in fraud.fraud_alerts_no_grace(df).collect()] == [6]


def test_fraud_activity_is_zero_for_users_without_failures(spark):
    df = logins(spark, [(0, "a", "FAILED", at(1)), (1, "a", "FAILED", at(40))])
    users = spark.createDataFrame([("a",), ("ghost",)], "user_id string")
    got = {r.user_id: r.total_failed for r in fraud.fraud_activity(df, users).collect()}
    assert got == {"a": 2, "ghost": 0}


def test_hopping_login_lies_in_six_windows(spark):
    df = logins(spark, [(0, "a", "SUCCESS", at(32)), (1, "a", "odd", at(32))])
    rows = windows.hopping_login_stats(df).orderBy("window_start").collect()
    starts = [r.window_start for r in rows]
    assert starts == [at(m) for m in (5, 10, 15, 20, 25, 30)]
    assert all(r.success_count == 1 and r.fail_count == 0 for r in rows)


def test_ip_bursts_skip_null_addresses(spark):
    rows = [(i, f"u{i % 3}", "FAILED", at(3), 0, "TABLET", "172.16.0.9") for i in range(6)]
    rows += [(10 + i, "x", "FAILED", at(3), 0, "TABLET", None) for i in range(6)]
    out = fraud.ip_failed_bursts(logins(spark, rows)).collect()
    assert [(r.ip, r.failed_count, r.distinct_users) for r in out] == [("172.16.0.9", 6, 3)]


def test_blocked_scans_equal_plain_windows(spark):
    import random
    rnd = random.Random(7)
    rows = [(s, rnd.choice("ab"), rnd.randint(0, 3), rnd.choice([None, 1, 5, 9]))
            for s in rnd.sample(range(500), 200)]
    df = spark.createDataFrame(rows, "seq long, k string, g int, v int")
    from pyspark.sql import Window
    w_all = Window.partitionBy("k").orderBy("seq")
    expected = df.select(
        "seq",
        F.row_number().over(w_all).alias("n"),
        F.max("v").over(w_all.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
        F.last("v", ignorenulls=True).over(w_all).alias("c"),
        F.last("v", ignorenulls=True).over(w_all.rowsBetween(Window.unboundedPreceding, -1)).alias("p"))
    for block in (1, 7, 1 << 20):
        got = (scans.running_count(df, ["k"], "seq", "n", block=block)
               .transform(lambda d: scans.running_max_before(d, ["k"], "seq", "v", "m", block=block))
               .transform(lambda d: scans.carry_forward(d, ["k"], "seq", ["v"], True, block, "_c"))
               .transform(lambda d: scans.carry_forward(d, ["k"], "seq", ["v"], False, block, "_p"))
               .select("seq", "n", "m", F.col("v_c").alias("c"), F.col("v_p").alias("p")))
        assert sorted(got.collect()) == sorted(expected.collect())


def test_hopping_totals_are_six_times_the_logins(spark, sf001):
    from eventlens.sources.tables import read_table
    logins = read_table(spark, sf001, "login_events")
    per_window = (logins.dropDuplicates(["seq"])
                  .groupBy(F.col("user_id"), F.window("event_time", "30 minutes", "5 minutes"))
                  .count().agg(F.sum("count")).collect()[0][0])
    distinct = logins.dropDuplicates(["seq"]).count()
    assert per_window == 6 * distinct
    stats = windows.hopping_login_stats(logins)
    failed = logins.dropDuplicates(["seq"]).where(F.col("login_status") == "FAILED").count()
    assert stats.agg(F.sum("fail_count")).collect()[0][0] == 6 * failed
