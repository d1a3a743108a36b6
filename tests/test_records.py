"""The record codec, decoding errors, text views, evolution and compatibility."""

from __future__ import annotations

import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.operators import records
from eventlens.sources import avro
from eventlens.sources import log as logio
from eventlens.sources.tables import read_table
from tests import record_model


def _encoded(values, types):
    return avro.encode([pa.array([v]) for v in values], types)[0].as_py()


def test_record_bytes_by_hand():
    assert _encoded(["RU", "HIGH"], ["string", "string"]).hex() == "0452550848494748"
    assert _encoded([0, -1, 64, -65], ["long"] * 4).hex() == "000180018101"
    assert _encoded([1.0, True, ""], ["double", "boolean", "string"]).hex() == "000000000000f03f0100"
    assert _encoded([-(1 << 63)], ["long"]).hex() == "ffffffffffffffffff01"


TYPES = ["string", "long", "double", "boolean", "int", "string"]
RECORD = st.tuples(st.text(), st.integers(-(1 << 63), (1 << 63) - 1), st.floats(allow_nan=False, allow_infinity=False),
                   st.booleans(), st.integers(-(1 << 31), (1 << 31) - 1), st.text())


@settings(max_examples=200, deadline=None)
@given(st.lists(RECORD, min_size=1, max_size=8), st.data())
def test_codec_agrees_with_one_record_at_a_time(rows, data):
    bodies = avro.encode([pa.array(c) for c in zip(*rows)], TYPES).to_pylist()
    assert bodies == [record_model.encode(r, TYPES) for r in rows]
    # Made up for the test: one of the bodies is cut short, and one goes on after its end.
    cut = data.draw(st.integers(0, len(bodies[0]) - 1))
    columns, ok = avro.decode(pa.array([*bodies, bodies[0][:cut], bodies[0] + b"\0"]), TYPES)
    assert ok.tolist() == [True] * len(rows) + [False, False]
    assert list(zip(*[c.to_pylist() for c in columns]))[:len(rows)] == rows
    texts = avro.to_json(list("abcdef"), columns).to_pylist()
    assert [tuple(json.loads(t).values()) for t in texts[:len(rows)]] == rows


def test_text_that_is_not_utf8_spoils_only_its_own_record():
    _, ok = avro.decode(pa.array([b"\x02a", b"\x02\xff", b"\x02b", b"\x80" * 11]), ["string"])
    assert ok.tolist() == [True, False, True, False]


def _log(spark, rows):
    return spark.createDataFrame(rows, schemas.TOPIC_LOG)


def test_decode_error_classes(spark, sf001):
    fields = read_table(spark, sf001, "schema_fields")
    # Made up for the test: one good message and deliberately corrupted copies of it.
    good = bytes([0, 0, 0, 0, 4]) + record_model.encode(["RU", "HIGH"], ["string", "string"])
    from datetime import datetime
    t = datetime(2025, 3, 1)
    rows = [
        (b"RU", good, "country-risk-events", 0, 0, t),
        (b"RU", None, "country-risk-events", 0, 1, t),
        (b"RU", b"\x01" + good[1:], "country-risk-events", 0, 2, t),
        (b"RU", good[:4], "country-risk-events", 0, 3, t),
        (b"RU", bytes([0, 0, 0, 0, 77]) + good[5:], "country-risk-events", 0, 4, t),
        (b"RU", good[:-1], "country-risk-events", 0, 5, t),
        (b"\xff", good + b"\x00", "country-risk-events", 0, 6, t),
    ]
    out = {r.offset: r for r in logio.decode_records(_log(spark, rows), fields).collect()}
    assert json.loads(out[0].record) == {"country": "RU", "risk_level": "HIGH"}
    assert out[0].subject == "country-risk-events-value" and out[0].raw is None
    assert [out[i].error for i in range(1, 7)] == [
        "null_value", "bad_magic", "bad_magic", "unknown_schema", "bad_body", "bad_body"]
    assert out[6].key == "�" and bytes(out[6].raw) == good + b"\x00"


def test_encoded_logins_decode_to_the_same_fields(spark, sf001):
    logins = read_table(spark, sf001, "login_events").dropDuplicates(["seq"])
    fields = read_table(spark, sf001, "schema_fields")
    enc = logio.encode_records(logins, list(schemas.LOGIN_FIELDS),
                               ["string"] * 5 + ["long"], 2, "user_id")
    as_log = enc.where(F.col("value").isNotNull()).select(
        "key", "value", F.lit("login-events").alias("topic"), F.lit(0).alias("partition"),
        F.col("seq").alias("offset"), F.col("event_time").alias("timestamp"))
    back = {r.offset: json.loads(r.record) for r in logio.decode_records(as_log, fields).collect()}
    source = {r.seq: r for r in logins.collect()}
    assert back
    for seq, rec in back.items():
        assert rec == {f: source[seq][f] for f in schemas.LOGIN_FIELDS}
    missing = enc.where(F.col("value").isNull()).collect()
    for r in missing:
        first = next(f for f in schemas.LOGIN_FIELDS if source[r.seq][f] is None)
        assert r.error == f"missing:{first}"


def test_text_view_matches_python_decoding(spark, odd_dir):
    log = read_table(spark, odd_dir, "topic_log")
    rows = logio.text_view(log.dropDuplicates(["topic", "partition", "offset"])).collect()
    raw = {(r.topic, r.partition, r.offset): r for r in log.collect()}
    for r in rows:
        src = raw[(r.topic, r.partition, r.offset)]
        for col in ("key", "value"):
            b = src[col]
            text, valid = getattr(r, f"{col}_text"), getattr(r, f"{col}_valid")
            if b is None:
                assert text is None and valid is None
            else:
                assert text == bytes(b).decode("utf-8", "replace")
                ok = True
                try:
                    bytes(b).decode("utf-8")
                except UnicodeDecodeError:
                    ok = False
                assert valid == ok


def test_evolution_examples(spark, sf001):
    from eventlens.plans import records as jobs
    users = jobs.evolve_user_records(spark, sf001).collect()
    assert users and all(r.compatible for r in users)
    assert all(r.email_address is not None for r in users if r.writer_version == 1)
    logins = jobs.evolve_login_records(spark, sf001).collect()
    v1 = [r for r in logins if r.writer_version == 1]
    v3 = [r for r in logins if r.writer_version == 3]
    assert v1 and all(r.compatible and r.geo_country == "UNKNOWN" for r in v1)
    assert all(not r.compatible and r.login_id is None for r in v3)


def _fields(spark, rows):
    full = [(s, v, sid, p, n, t, d is not None, d, a) for s, v, sid, p, n, t, d, a in rows]
    return spark.createDataFrame(full, schemas.SCHEMA_FIELDS)


def test_compatibility_rules(spark):
    rows = [
        ("s-add", 1, 1, 0, "a", "string", None, []),
        ("s-add", 2, 2, 0, "a", "string", None, []), ("s-add", 2, 2, 1, "b", "string", None, []),
        ("s-def", 1, 3, 0, "a", "string", None, []),
        ("s-def", 2, 4, 0, "a", "string", None, []), ("s-def", 2, 4, 1, "b", "string", '""', []),
        ("s-rm", 1, 5, 0, "a", "string", None, []), ("s-rm", 1, 5, 1, "b", "string", None, []),
        ("s-rm", 2, 6, 0, "a", "string", None, []),
        ("s-type", 1, 7, 0, "a", "string", None, []), ("s-type", 2, 8, 0, "a", "long", None, []),
        ("s-alias", 1, 9, 0, "a", "string", None, []),
        ("s-alias", 2, 10, 0, "z", "string", None, ["a"]),
    ]
    fields = _fields(spark, rows)
    policies = spark.createDataFrame([(None, "FULL")], "subject string, mode string")
    log = spark.createDataFrame([], schemas.TOPIC_LOG)
    out = {(r.subject, r.direction, r.change) for r in
           records.audit_compatibility(log, fields, policies).collect()}
    assert out == {("s-add", "BACKWARD", "added_field_without_default"),
                   ("s-rm", "FORWARD", "removed_field_without_default"),
                   ("s-type", "BACKWARD", "type_changed"), ("s-type", "FORWARD", "type_changed"),
                   # Version 1 does not know the new name: only a reader's own aliases count.
                   ("s-alias", "FORWARD", "removed_field_without_default")}
    backward = spark.createDataFrame([(None, "BACKWARD")], "subject string, mode string")
    only = {(r.subject, r.direction) for r in
            records.audit_compatibility(log, fields, backward).collect()}
    assert ("s-rm", "FORWARD") not in only and ("s-add", "BACKWARD") in only


def test_audit_on_stored_schemas(spark, sf001):
    from eventlens.plans import records as jobs
    rows = jobs.audit_compatibility(spark, sf001).collect()
    found = {(r.subject, r.version, r.compared_version, r.direction, r.change, r.field) for r in rows}
    # The login schema's third version (full, transitive) changed the type of login_time. The user schema's
    # third version (full) renamed email, which version 2 looks for in vain.
    assert found == {
        ("user-events-value", 3, 2, "FORWARD", "removed_field_without_default", "email"),
        ("login-events-value", 3, 1, "BACKWARD", "type_changed", "login_time"),
        ("login-events-value", 3, 1, "FORWARD", "type_changed", "login_time"),
        ("login-events-value", 3, 2, "BACKWARD", "type_changed", "login_time"),
        ("login-events-value", 3, 2, "FORWARD", "type_changed", "login_time"),
    }
    usage = {(r.subject, r.version): r.messages for r in jobs.schema_usage(spark, sf001).collect()}
    for r in rows:
        affected = r.compared_version if r.direction == "BACKWARD" else r.version
        assert r.affected_records == usage.get((r.subject, affected), 0)


def test_audit_agrees_with_reading_the_records(spark, sf001):
    """For every two versions, a reader fails on a writer's records exactly where the audit reports a change."""
    fields = read_table(spark, sf001, "schema_fields")
    versions = {(r.subject, r.version): r.schema_id for r in fields.select("subject", "version", "schema_id").distinct().collect()}
    log = spark.createDataFrame([], schemas.TOPIC_LOG)
    everything = spark.createDataFrame([(None, "FULL_TRANSITIVE")], "subject string, mode string")
    broken = {(r.subject, *((r.version, r.compared_version) if r.direction == "BACKWARD" else (r.compared_version, r.version)))
              for r in records.audit_compatibility(log, fields, everything).collect()}
    for subject, reader in versions:
        resolved = records.resolution(fields, records.reader_fields(fields, subject, reader)).collect()
        readable = {r["w_id"]: r["compatible"] for r in resolved}
        for (other, writer), schema_id in versions.items():
            if other == subject and writer != reader:
                assert readable[schema_id] != ((subject, reader, writer) in broken), (subject, reader, writer)
