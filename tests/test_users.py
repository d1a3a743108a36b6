"""The user-command fold against a sequential model, on built rows and stored commands."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.operators import users
from eventlens.sources.tables import read_table
from tests import user_model

T0 = datetime(2025, 3, 1)


def _cmd(seq, op, uid=None, name=None, email=None, country=None, dept=None, salary=None,
         status=None, minutes=None):
    return (seq, T0 + timedelta(minutes=seq if minutes is None else minutes), op, uid, name, email,
            country, dept, salary, status)


# Names and addresses below are made up for the test.
def _full(seq, uid, name="Alice Tester", salary=85000.0, **kw):
    return _cmd(seq, "create", uid, name, "alice@test.com", "UK", "SALES", salary, "ACTIVE", **kw)


EDGE_COMMANDS = [
    _full(1, "u1"),
    _cmd(2, "update", "u1", name="Alice Updated", salary=90000.0),
    _cmd(3, "update", "u1", salary=0.0, country="RU"),
    _cmd(4, "delete", "u1"),
    _cmd(5, "update", "u1", name="ghost"),
    _cmd(6, "delete", "u1"),
    _full(7, "u2"),
    _full(8, "u2", name="second"),
    _full(9, None, name="no id"),
    _cmd(10, "create", "u3", "x", None, "UK", "SALES", 1.0, "ACTIVE"),
    _cmd(11, "upsert", "u2"),
    _cmd(12, "delete", None),
    _full(13, "u1", name="again", salary=-1.0),
    _cmd(14, "update", "u1", salary=-1.0),
    _cmd(15, "update", "u2", name=None, salary=120000.0, minutes=2),
    _cmd(16, "patch", None),
]


def _compare(spark, cmd_df):
    rows = [r.asDict() for r in cmd_df.collect()]
    ids = {r["seq"]: r["uid"] for r in users.fold_commands(cmd_df).select("seq", "uid").collect()}
    changes, refused, current = user_model.run(rows, lambda s: ids[s])
    got_changes = sorted(tuple(r) for r in users.user_changelog(cmd_df).collect())
    assert got_changes == sorted(changes)
    got_refused = sorted(tuple(r) for r in users.user_command_rejections(cmd_df).collect())
    assert got_refused == sorted(refused)
    table = users.merge_changes(None, users.user_changelog(cmd_df))
    got_current = sorted(tuple(r) for r in users.live_rows(table).collect())
    assert got_current == sorted(current)
    # Merging the same changes again leaves the table unchanged.
    again = users.merge_changes(table, users.user_changelog(cmd_df))
    assert sorted(tuple(r) for r in users.live_rows(again).collect()) == got_current
    # Every command is either a change or a rejection.
    assert len(got_changes) + len(got_refused) == len(rows)


def test_lifecycle_edge_cases(spark):
    df = spark.createDataFrame(EDGE_COMMANDS, schemas.USER_COMMANDS)
    _compare(spark, df)
    log = {r.seq: r for r in users.user_changelog(df).collect()}
    assert log[2].name == "Alice Updated" and log[2].salary == 90000.0
    assert log[3].salary == 90000.0 and log[3].country == "UK"
    assert log[4].status == "DELETED"
    assert 5 not in log and 6 not in log and 8 not in log
    assert log[9].user_id is not None
    assert log[13].salary == -1.0 and log[14].salary == -1.0


def test_fold_with_small_blocks_matches(spark):
    from eventlens.operators import scans
    df = spark.createDataFrame(EDGE_COMMANDS, schemas.USER_COMMANDS)
    old = scans.DEFAULT_BLOCK
    try:
        scans.carry_forward.__defaults__ = (True, 3, "_carried")
        _compare(spark, df)
    finally:
        scans.carry_forward.__defaults__ = (True, old, "_carried")


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_stored_commands_match_model(spark, data_root, sf):
    _compare(spark, read_table(spark, os.path.join(data_root, sf), "user_commands"))


def test_odd_commands_match_model(spark, odd_dir):
    _compare(spark, read_table(spark, odd_dir, "user_commands"))


def test_users_table_round_trip(spark, scratch):
    from eventlens.sources.users_table import read_users, write_users
    df = spark.createDataFrame(EDGE_COMMANDS, schemas.USER_COMMANDS)
    table = users.live_rows(users.merge_changes(None, users.user_changelog(df)))
    write_users(table, f"{scratch}/users")
    with pytest.raises(Exception):
        write_users(table, f"{scratch}/users")
    write_users(table, f"{scratch}/users", mode="overwrite")
    assert sorted(read_users(spark, f"{scratch}/users").collect()) == sorted(table.collect())


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_command_user_activity_matches_brute_force(spark, data_root, sf):
    sf001 = os.path.join(data_root, sf)
    from datetime import timedelta as td

    from eventlens.operators import changelog
    from eventlens.plans import users as jobs
    cmds = read_table(spark, sf001, "user_commands")
    rows = [r.asDict() for r in cmds.collect()]
    times = {r["seq"]: r["event_time"] for r in rows}
    ids = {r["seq"]: r["uid"] for r in users.fold_commands(cmds).select("seq", "uid").collect()}
    changes, _, _ = user_model.run(rows, lambda s: ids[s])
    by_user: dict[str, list] = {}
    for c in changes:
        by_user.setdefault(c[2], []).append(c)
    versions = changelog.country_risk_versions(read_table(spark, sf001, "country_risk_changes")).collect()
    logins = read_table(spark, sf001, "login_events").dropDuplicates(["seq"]).collect()
    want = set()
    for login in logins:
        for c in by_user.get(login.user_id, []):
            t_c = times[c[0]]
            if abs(login.event_time - t_c) > td(hours=1):
                continue
            at = max(login.event_time, t_c)
            country, salary = c[5], c[7]
            risk = next((v.risk_level for v in versions if v.country == country
                         and v.valid_from <= at and (v.valid_to is None or at < v.valid_to)), None)
            if risk is None:
                continue
            if (salary is not None and salary > 100000 and risk == "HIGH"
                    and login.login_status == "FAILED" and login.device is not None
                    and login.device != "CORPORATE_DEVICE"):
                want.add((login.seq, c[0]))
    got = {(r.login_seq, r.command_seq) for r in jobs.command_user_activity(spark, sf001).collect()}
    assert got == want
    if sf == "sf0.1":
        assert want
