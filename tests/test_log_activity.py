"""Activity joined straight from the message log, and derived tables published as messages."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from eventlens.plans import records
from eventlens.plans.derived import publish_derived_streams
from eventlens.schemas import PUBLISHED_TOPICS
from eventlens.sources.published import read_published
from eventlens.sources.tables import read_stream_folder, read_table
from eventlens.streaming import log_activity
from tests import record_model
from tests.test_streaming import run_in_two_legs, stage


def _risk_at(changes, country, at):
    level = None
    for time, _, _, risk in sorted(changes[country], key=lambda c: c[:3]):
        level = risk if time <= at else level
    return level


def _expected(spark, base):
    decoded = records.decode_topic_log(spark, base).collect()
    times = {(r.topic, r.partition, r.offset): r.timestamp for r in decoded}
    changes = defaultdict(list)
    for r in decoded:
        risk = _risk_in(r.record)
        if r.topic == "country-risk-events" and r.key is not None and (risk or r.error == "null_value"):
            changes[r.key].append((r.timestamp, r.partition, r.offset, risk))
    users = defaultdict(list)
    for u in records.evolve_user_records(spark, base).where("compatible").collect():
        users[u.user_id].append((u, times["user-events", u.partition, u.offset]))
    out = {}
    for l in records.evolve_login_records(spark, base).where("compatible").collect():
        for u, time in users[l.user_id]:
            at = max(time, l.timestamp)
            risk = _risk_at(changes, u.country, at)
            if abs(time - l.timestamp) <= timedelta(hours=1) and risk:
                high = risk == "HIGH" and l.login_status == "FAILED" and l.device != "CORPORATE_DEVICE" and u.salary > 100_000
                out[l.partition, l.offset, u.partition, u.offset] = (l.login_id, u.country, u.salary, risk, at, high)
    return out


def _risk_in(record):
    return json.loads(record).get("risk_level") if record else None


def _busy_evening(spark, base, folder):
    """The stored log with its month squeezed into four hours around a midnight, made up for the
    test so that many logins have user records close to them."""
    start = F.unix_micros(F.lit("2025-03-01").cast("timestamp"))
    log = read_table(spark, base, "topic_log").withColumn("timestamp", F.timestamp_micros(
        start + F.lit(79_200_000_000) + F.floor((F.unix_micros("timestamp") - start) / 200_000) * 1000))
    log.write.parquet(f"{folder}/topic_log.parquet")
    read_table(spark, base, "schema_fields").write.parquet(f"{folder}/schema_fields.parquet")
    return folder


def test_activity_from_the_log_survives_a_restart(spark, sf001, scratch):
    base = _busy_evening(spark, sf001, f"{scratch}/tables")
    want = _expected(spark, base)
    fields = read_table(spark, base, "schema_fields")
    risks = log_activity.risk_versions(read_table(spark, base, "topic_log"), fields)
    add_next = stage(spark, base, "topic_log", f"{scratch}/log", 3, order="offset")
    run_in_two_legs(lambda: log_activity.start_log_activity(
        read_stream_folder(spark, f"{scratch}/log", "topic_log", 1), fields, risks, f"{scratch}/job"), add_next)
    rows = spark.read.parquet(f"{scratch}/job/user_activity").collect()
    got = {(r.login_partition, r.login_offset, r.user_partition, r.user_offset):
           (r.login_id, r.country, r.salary, r.risk_level, r.event_time, r.high_risk) for r in rows}
    assert len(want) > 50 and len(rows) == len(got) and got == want
    assert spark.read.parquet(f"{scratch}/job/high_risk_activity").count() == sum(v[-1] for v in want.values())


def test_published_messages_hold_the_fields(spark, sf0001, scratch):
    messages = publish_derived_streams(spark, sf0001, scratch).collect()
    tables = {name: read_published(spark, scratch, name) for name in PUBLISHED_TOPICS}
    assert len(messages) == sum(t.count() for t in tables.values())
    for name, (topic, schema_id, fields) in PUBLISHED_TOPICS.items():
        user_seq = "seq" if name == "user_department_stream" else "user_seq"
        login_seq = F.lit(None) if name == "user_department_stream" else F.col("login_seq")
        source = {(r["l"], r["u"]): r for r in tables[name].select("*", login_seq.alias("l"), F.col(user_seq).alias("u")).collect()}
        mine = [m for m in messages if m.topic == topic]
        assert len(mine) == len(source)
        for m in mine:
            values = [source[m.login_seq, m.user_seq][f.lower()] for f in fields]
            missing = [f for f, v in zip(fields, values) if v is None]
            if missing:
                assert (m.value, m.error) == (None, f"missing:{missing[0]}")
            else:
                assert m.error is None and bytes(m.value[:5]) == b"\0" + schema_id.to_bytes(4, "big")
                types = ["double" if isinstance(v, float) else "string" for v in values]
                assert record_model.decode(bytes(m.value[5:]), types) == values
