"""Looking into topics, and rewriting their records under one schema version."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.operators import records
from eventlens.operators.windows import first_distinct
from eventlens.plans import records as jobs
from eventlens.sources import log as logio
from eventlens.sources.tables import read_table

START = datetime(2025, 3, 1)


@pytest.fixture()
def small(spark, scratch):
    """An invented topic of country risks: two records, copies, a null value, text, and another topic."""
    record = bytes([0]) + (4).to_bytes(4, "big")
    rows = [(b"RU", record + b"\x04RU\x08HIGH", 0, 7, 3), (b"RU", record + b"\x04RU\x08HIGH", 0, 7, 3),
            (b"NO", record + b"\x04NO\x06LOW", 1, 2, 1), (b"NO", None, 1, 3, 4), (b"\xff", b"text", 0, 5, 1)]
    log = [(k, v, "country-risk-events", p, o, START + timedelta(hours=h)) for k, v, p, o, h in rows]
    log.append((b"x", b"early", "login-events", 0, 0, START))
    spark.createDataFrame(log, schemas.TOPIC_LOG).write.parquet(f"{scratch}/topic_log.parquet")
    fields = [("country-risk-events-value", 1, 4, n, name, "string", False, None, []) for n, name in
              enumerate(["country", "risk_level"])]
    spark.createDataFrame(fields, schemas.SCHEMA_FIELDS).write.parquet(f"{scratch}/schema_fields.parquet")
    # Seven failed logins of one user within a window: the sixth and seventh raise alerts.
    logins = spark.createDataFrame([(n, "ann", START + timedelta(seconds=n)) for n in range(7)],
                                   "seq long, user_id string, event_time timestamp")
    logins.withColumn("login_status", F.lit("FAILED")).write.parquet(f"{scratch}/login_events.parquet")
    return scratch


WANT = [  # position, partition, offset, hours, key, record, error
    (1, 0, 5, 1, "�", None, "bad_magic"),
    (2, 1, 2, 1, "NO", {"country": "NO", "risk_level": "LOW"}, None),
    (3, 0, 7, 3, "RU", {"country": "RU", "risk_level": "HIGH"}, None),
    (4, 1, 3, 4, "NO", None, "null_value")]


@pytest.mark.parametrize("n", [1, 3, 9])
def test_peek_shows_the_first_messages(spark, small, n):
    rows = sorted(jobs.peek_topic(spark, small, "country-risk-events", n).collect())
    got = [(r.position, r.partition, r.offset, r.timestamp, r.key, r.record and json.loads(r.record), r.error) for r in rows]
    assert got == [(a, b, c, START + timedelta(hours=h), *rest) for a, b, c, h, *rest in WANT[:n]]


def test_browsing_shows_every_topic(spark, small):
    rows = jobs.browse_topics(spark, small, 3).orderBy("topic", "position").collect()
    got = [(r.topic, r.position, r.type, r.key, r.record and json.loads(r.record), r.error, r.text) for r in rows]
    assert got == [("country-risk-events", p, "AVRO", key, record, error, None) for p, _, _, _, key, record, error in WANT[:3]] + [
        ("fraud-alerts", 1, "STRING", "ann", None, None, "FRAUD_ALERT - Failed Attempts: 6"),
        ("fraud-alerts", 2, "STRING", "ann", None, None, "FRAUD_ALERT - Failed Attempts: 7"),
        ("login-events", 1, "AVRO", "x", None, "bad_magic", None)]


def test_first_rows_past_many_copies(spark):
    rows = spark.createDataFrame([(0, "a")] * 50 + [(n, "b") for n in range(1, 9)], "seq long, name string").repartition(4)
    assert [r.seq for r in first_distinct(rows, 4, ["seq"], ["seq"]).collect()] == [0, 1, 2, 3]
    assert first_distinct(rows.where("seq > 99"), 4, ["seq"], ["seq"]).collect() == []


def test_upgraded_records_keep_their_fields(spark, sf0001):
    fields = read_table(spark, sf0001, "schema_fields")
    upgraded = jobs.upgrade_log_records(spark, sf0001)
    stored = records.messages(read_table(spark, sf0001, "topic_log").where(F.col("topic").isin(*jobs.UPGRADES)))
    assert upgraded.count() == stored.count()
    assert upgraded.where((F.col("value").isNull()) == (F.col("error").isNull())).count() == 0
    for job, (topic, (subject, version)) in zip((jobs.evolve_user_records, jobs.evolve_login_records), jobs.UPGRADES.items()):
        names = [f["name"] for f in records.reader_fields(fields, subject, version)]
        want = job(spark, sf0001).where("compatible").select("partition", "offset", *names).collect()
        new = upgraded.where((F.col("topic") == topic) & F.col("error").isNull())
        decoded = logio.decode_records(new, fields).select("partition", "offset", "version", "record").collect()
        assert {r.version for r in decoded} == {version}
        assert {(r.partition, r.offset): json.loads(r.record) for r in decoded} == {
            (r.partition, r.offset): {name: r[name] for name in names} for r in want}
        # Upgrading again changes nothing.
        kept = logio.decode_records(new.withColumn("raw_key", F.col("key")).withColumn("old_value", F.col("value")), fields,
                                    ("raw_key", "old_value"))
        assert records.upgrade_records(kept, fields, subject, version).where("not value <=> old_value").count() == 0
