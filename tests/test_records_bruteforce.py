"""Decoding and schema evolution against a plain-Python reading of the stored log."""

from __future__ import annotations

import json

import pytest

from eventlens.plans import records as jobs
from eventlens.sources.tables import read_table
from tests import record_model


def _schemas(spark, base):
    rows = read_table(spark, base, "schema_fields").collect()
    by_id: dict[int, dict] = {}
    for r in rows:
        s = by_id.setdefault(r.schema_id, {"subject": r.subject, "version": r.version, "fields": []})
        s["fields"].append((r.position, r.name, r.type, r.has_default, r.default_value,
                            list(r.aliases or [])))
    for s in by_id.values():
        s["fields"].sort()
    return by_id


def _decode_all(spark, base):
    schemas = _schemas(spark, base)
    out = {}
    for r in read_table(spark, base, "topic_log").collect():
        ident = (r.topic, r.partition, r.offset)
        value = None if r.value is None else bytes(r.value)
        sid = record = error = None
        if value is None:
            error = "null_value"
        elif len(value) < 5 or value[0] != 0:
            error = "bad_magic"
        else:
            sid = int.from_bytes(value[1:5], "big", signed=True)
            if sid not in schemas:
                error = "unknown_schema"
            else:
                fields = schemas[sid]["fields"]
                try:
                    vals = record_model.decode(value[5:], [f[2] for f in fields])
                    record = dict(zip([f[1] for f in fields], vals))
                except record_model.BodyError:
                    error = "bad_body"
        out[ident] = (sid, record, error)
    return schemas, out


@pytest.fixture(scope="module")
def decoded(spark, sf001):
    return _decode_all(spark, sf001)


def test_decode_matches_python(spark, sf001, decoded):
    schemas, want = decoded
    got = jobs.decode_topic_log(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        sid, record, error = want[(r.topic, r.partition, r.offset)]
        assert (r.schema_id, r.error) == (sid, error)
        assert (json.loads(r.record) if r.record else None) == record
        if sid in schemas:
            assert (r.subject, r.version) == (schemas[sid]["subject"], schemas[sid]["version"])


def _evolve(schemas, reader_subject, reader_version, record, sid):
    reader = next(s for s in schemas.values()
                  if s["subject"] == reader_subject and s["version"] == reader_version)
    writer = {f[1]: f[2] for f in schemas[sid]["fields"]}
    values = {}
    for _, name, rtype, has_default, default, aliases in reader["fields"]:
        source = name if name in writer else next((a for a in aliases if a in writer), None)
        if source is None:
            if not has_default:
                return False, None
            values[name] = json.loads(default)
        elif writer[source] != rtype:
            return False, None
        else:
            values[name] = record[source]
    return True, values


@pytest.mark.parametrize("topic,subject,version,job", [
    ("user-events", "user-events-value", 3, jobs.evolve_user_records),
    ("login-events", "login-events-value", 2, jobs.evolve_login_records),
])
def test_evolution_matches_python(spark, sf001, decoded, topic, subject, version, job):
    schemas, messages = decoded
    want = {}
    for (t, part, off), (sid, record, error) in messages.items():
        if t == topic and error is None:
            want[(part, off)] = (schemas[sid]["version"], *_evolve(schemas, subject, version, record, sid))
    got = job(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        wv, ok, values = want[(r.partition, r.offset)]
        assert (r.writer_version, r.compatible) == (wv, ok)
        for name, v in (values or {}).items():
            assert getattr(r, name) == v, (name, getattr(r, name), v)


def test_merged_login_stream_counts(spark, sf001, decoded):
    _, messages = decoded
    logins = read_table(spark, sf001, "login_events").dropDuplicates(["seq"]).count()
    merged = jobs.merge_login_streams(spark, sf001)
    from_log = merged.where("source = 'log'").count()
    compatible = jobs.evolve_login_records(spark, sf001).where("compatible").count()
    assert merged.where("source = 'events'").count() == logins
    assert from_log == compatible
