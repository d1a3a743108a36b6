"""Streams equal batch results across a stop and restart, with replayed copies."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventlens.operators import changelog, enrich, fraud, records, users
from eventlens.plans import records as record_jobs
from eventlens.sources.tables import read_stream, read_stream_folder, read_table
from eventlens.streaming import activity, alerts, ingest, tables


def stage(spark, base, name, landing, parts, order="seq"):
    """Write the table into ``landing`` as ``parts`` files in ``order`` ranges; return a
    function that appends the next file (``None`` when none is left), and the last one
    repeats a sample of earlier rows to replay copies."""
    df = read_table(spark, base, name)
    bounds = df.agg(F.min(order), F.max(order)).collect()[0]
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    pieces = [df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
              for i in range(parts)]
    pieces.append(df.sample(fraction=0.05, seed=3))
    state = {"i": 0}

    def add_next():
        if state["i"] >= len(pieces):
            return None
        pieces[state["i"]].coalesce(1).write.mode("append").parquet(landing)
        state["i"] += 1
        return state["i"]
    return add_next


def _stale_seqs(spark, df, grace_hours=24):
    """Rows more than ``grace_hours`` behind the latest event time among earlier rows."""
    from eventlens.operators.scans import running_max_before
    timed = running_max_before(df.dropDuplicates(["seq"]).withColumn("_all", F.lit(0)),
                               ["_all"], "seq", "event_time", "_before")
    late = timed.where(F.col("event_time") < F.col("_before") - F.expr(f"INTERVAL {grace_hours} HOURS"))
    return {r.seq for r in late.select("seq").collect()}


def run_in_two_legs(start, add_next, first=2):
    for _ in range(first):
        add_next()
    alerts.run_to_end(start())
    while add_next() is not None:
        pass
    alerts.run_to_end(start())


@pytest.fixture()
def base(sf001):
    return sf001


def test_fraud_alerts_stream_within_bounds(spark, base, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    add = stage(spark, base, "login_events", landing, 3)
    run_in_two_legs(lambda: alerts.start_fraud_alerts(
        read_stream_folder(spark, landing, "login_events", 1), root), add)
    got = {(r.user_id, r.window_start): r.failed_count for r in alerts.alert_table(spark, root).collect()}
    logins = read_table(spark, base, "login_events")
    full = {(r.user_id, r.window_start): r.failed_count
            for r in fraud.tumbling_failed_counts(logins).collect()}
    kept = (fraud.flag_late(logins).where(~F.col("is_late"))
            .groupBy("user_id", "window_start").count().collect())
    lower = {(r.user_id, r.window_start): r["count"] for r in kept}
    for key, n in got.items():
        assert lower.get(key, 0) <= n <= full[key] and n > 5
    for key, n in lower.items():
        if n > 5:
            assert key in got


def test_hopping_stream_never_exceeds_batch(spark, base, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    add = stage(spark, base, "login_events", landing, 3)
    run_in_two_legs(lambda: alerts.start_hopping_stats(
        read_stream_folder(spark, landing, "login_events", 1), root), add)
    from eventlens.operators.windows import hopping_login_stats
    batch = {(r.user_id, r.window_start): (r.fail_count, r.success_count)
             for r in hopping_login_stats(read_table(spark, base, "login_events")).collect()}
    got = {(r.user_id, r.window_start): (r.fail_count, r.success_count)
           for r in alerts.hopping_table(spark, root).collect()}
    logins = read_table(spark, base, "login_events")
    stale = _stale_seqs(spark, logins)
    fresh = logins.where(~F.col("seq").isin(list(stale))) if stale else logins
    lower = {(r.user_id, r.window_start): (r.fail_count, r.success_count)
             for r in hopping_login_stats(fresh).collect()}
    for key, (f, s) in got.items():
        assert f <= batch[key][0] and s <= batch[key][1]
    for key, (f, s) in lower.items():
        assert key in got
        assert got[key][0] >= f and got[key][1] >= s


def test_department_table_stream_equals_latest(spark, base, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    add = stage(spark, base, "department_changes", landing, 3)
    run_in_two_legs(lambda: tables.start_department_table(
        read_stream_folder(spark, landing, "department_changes", 1), root), add)
    got = tables.department_table(spark, root)
    want = changelog.latest_departments(read_table(spark, base, "department_changes"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_current_users_stream_equals_batch(spark, base, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    df = read_table(spark, base, "user_commands")
    bounds = df.agg(F.min("seq"), F.max("seq")).collect()[0]
    step = (bounds[1] - bounds[0]) // 3 + 1
    pieces = [df.where((F.col("seq") >= bounds[0] + i * step) & (F.col("seq") < bounds[0] + (i + 1) * step))
              for i in range(3)]
    it = iter(pieces)

    def add_next():
        piece = next(it, None)
        if piece is None:
            return None
        piece.coalesce(1).write.mode("append").parquet(landing)
        return 1
    run_in_two_legs(lambda: tables.start_current_users(
        read_stream_folder(spark, landing, "user_commands", 1), root), add_next, first=1)
    got = tables.current_users_table(spark, root)
    want = users.live_rows(users.merge_changes(None, users.user_changelog(df)))
    assert sorted(got.collect()) == sorted(want.collect())
    changes = spark.read.parquet(f"{root}/changelog").select(*users.CHANGELOG_COLUMNS)
    assert sorted(changes.collect()) == sorted(users.user_changelog(df).collect())


def test_ingest_stream_equals_decode(spark, base, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    add = stage(spark, base, "topic_log", landing, 3, order="offset")
    run_in_two_legs(lambda: ingest.start_ingest(
        read_stream_folder(spark, landing, "topic_log", 1),
        read_table(spark, base, "schema_fields"), root), add)
    got = ingest.ingested_messages(spark, root)
    want = record_jobs._decoded(spark, base)
    cols = ["topic", "partition", "offset", "error", "record", "schema_id", "key"]
    assert got.count() == want.count()
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    typed = spark.read.parquet(f"{root}/topics/login-events")
    assert typed.count() == want.where("topic = 'login-events' AND error IS NULL").count()


def test_activity_stream_is_a_subset_and_complete_in_one_batch(spark, base, scratch):
    versions = changelog.country_risk_versions(read_table(spark, base, "country_risk_changes"))
    batch = enrich.high_risk_activity(enrich.user_activity_stream(
        read_table(spark, base, "login_events"), read_table(spark, base, "user_events"), versions))
    want = sorted(batch.select(*activity.ACTIVITY_COLUMNS).collect())
    root = f"{scratch}/one"
    alerts.run_to_end(activity.start_activity(
        read_stream(spark, base, "login_events"), read_stream(spark, base, "user_events"),
        versions, root))
    got = sorted(spark.read.parquet(f"{root}/filtered_user_activity").collect())
    assert got == want
    landing_l, landing_u, root2 = f"{scratch}/ll", f"{scratch}/lu", f"{scratch}/two"
    add_l = stage(spark, base, "login_events", landing_l, 2)
    add_u = stage(spark, base, "user_events", landing_u, 2)

    def add_both():
        a, b = add_l(), add_u()
        return a if a is not None else b
    run_in_two_legs(lambda: activity.start_activity(
        read_stream_folder(spark, landing_l, "login_events", 1),
        read_stream_folder(spark, landing_u, "user_events", 1), versions, root2), add_both, first=1)
    split = spark.read.parquet(f"{root2}/filtered_user_activity").collect()
    assert len(split) == len(set(split))
    assert set(split) <= set(want)
    stale_logins = _stale_seqs(spark, read_table(spark, base, "login_events"))
    stale_users = _stale_seqs(spark, read_table(spark, base, "user_events"))
    must = {r for r in want if r.login_seq not in stale_logins and r.user_seq not in stale_users}
    assert must <= set(split)


def test_user_department_stream_equals_batch(spark, base, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    add = stage(spark, base, "user_events", landing, 3)
    versions = changelog.department_versions(read_table(spark, base, "department_changes"))
    run_in_two_legs(lambda: activity.start_user_department(
        read_stream_folder(spark, landing, "user_events", 1), versions, root), add)
    got = spark.read.parquet(f"{root}/user_department_stream")
    want = enrich.user_department(read_table(spark, base, "user_events"), versions)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_window_counts_in_state(spark, base, scratch):
    root = f"{scratch}/job"
    out = alerts.read_window_counts(spark, base, root).collect()
    assert out and os.path.isdir(f"{root}/checkpoint")
    full = {(r.user_id, r.window_start): r.failed_count
            for r in fraud.tumbling_failed_counts(read_table(spark, base, "login_events")).collect()}
    # One micro-batch read everything, so the windows still in state hold full counts.
    for r in out:
        assert r.failed_count == full[(r.user_id, r.window_start)]


def test_count_changes_stream_equals_batch(spark, base, scratch):
    from eventlens.streaming import changes
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    add = stage(spark, base, "login_events", landing, 2)
    run_in_two_legs(lambda: changes.start_count_changes(
        read_stream_folder(spark, landing, "login_events", 1), root), add, first=1)
    got = changes.count_changes_table(spark, root)
    want = fraud.count_changes(read_table(spark, base, "login_events"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_no_grace_stream_equals_batch_rule(spark, base, scratch):
    from eventlens.streaming import no_grace
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    add = stage(spark, base, "login_events", landing, 3)
    run_in_two_legs(lambda: no_grace.start_no_grace_alerts(
        read_stream_folder(spark, landing, "login_events", 1), root), add)
    got = sorted(tuple(r) for r in no_grace.no_grace_alert_table(spark, root).collect())
    want = sorted(tuple(r) for r in fraud.fraud_alerts_no_grace(
        read_table(spark, base, "login_events")).collect())
    assert got == want


def test_raw_alert_stream_equals_batch(spark, base, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    add = stage(spark, base, "topic_log", landing, 2, order="offset")
    run_in_two_legs(lambda: alerts.start_raw_alerts(
        read_stream_folder(spark, landing, "topic_log", 1), root), add, first=1)
    got = alerts.raw_count_table(spark, root)
    want = records.raw_fraud_alerts(read_table(spark, base, "topic_log"), threshold=0)
    assert sorted(got.drop("alert").collect()) == sorted(want.drop("alert").collect())
    assert got.where("alert is not null").count() == want.where("failed_count > 5").count()
