"""Live enrichment: dimensions that change while events arrive, over several runs of one job."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlens.sources.tables import read_stream_folder
from eventlens.streaming import live
from eventlens.streaming.alerts import run_to_end

START = datetime(2025, 3, 10)
SCHEMAS = {
    "login_events": "seq long, user_id string, login_id string, login_status string, device string, event_time timestamp",
    "user_events": "seq long, user_id string, name string, department_id string, country string, salary double, event_time timestamp",
    "department_changes": "seq long, department_id string, department_name string, department_budget double, event_time timestamp",
    "country_risk_changes": "seq long, country string, risk_level string, event_time timestamp",
}


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


#: Invented rows by run. A later run brings changes of earlier times, a stale one, and copies.
RUNS = [
    {"user_events": [(0, "ann", "Ann", "ENG", "NO", 2e5, at(2)), (1, "bob", "Bob", "OPS", "RU", 2e5, at(3))],
     "login_events": [(0, "ann", "a", "FAILED", "TABLET", at(2.5)), (1, "bob", "b", "FAILED", "TABLET", at(5))],
     "department_changes": [(0, "ENG", "First", 1.0, at(1))],
     "country_risk_changes": [(0, "RU", "HIGH", at(0))]},
    {"user_events": [(2, "bob", "Bob", "ENG", "RU", 3e5, at(4.5)), (0, "ann", "Ann", "ENG", "NO", 2e5, at(2))],
     "department_changes": [(1, "ENG", "Second", 2.0, at(4)), (2, "OPS", "Late", 3.0, at(2.5)), (3, "ENG", None, None, at(30))],
     "country_risk_changes": [(1, "NO", "HIGH", at(1)), (2, "RU", "LOW", at(26))]},
    {"user_events": [(3, "eve", "Eve", "ENG", "RU", 1.0, at(31)), (4, "eve", "Eve", None, None, None, at(31))],
     "department_changes": [(4, "OPS", "Stale", 4.0, at(2)), (5, "ENG", "Back", 5.0, at(30.5)), (5, "ENG", "Back", 5.0, at(30.5))],
     "country_risk_changes": [(3, "NO", None, at(2))]},
]
DEPARTMENTS = [{0: "First", 1: None}, {0: "First", 1: "Late", 2: "Second"},
               {0: "First", 1: "Late", 2: "Second", 3: "Back", 4: None}]
ACTIVITY = [set(), {(0, 0, "HIGH"), (1, 2, "HIGH")}, {(1, 2, "HIGH")}]


@pytest.fixture()
def run(spark, scratch):
    def add(rows: dict[str, list]) -> None:
        for name, schema in SCHEMAS.items():
            (spark.createDataFrame(rows.get(name, []), schema).coalesce(1)
             .write.mode("append").parquet(f"{scratch}/in/{name}"))
        run_to_end(live.start_live_enrichment(
            *[read_stream_folder(spark, f"{scratch}/in/{name}", name) for name in SCHEMAS], f"{scratch}/job"))

    return add


def test_changes_reach_events_read_before_them(spark, scratch, run):
    table = lambda name: live.derived_table(spark, f"{scratch}/job", name)
    for rows, departments, activity in zip(RUNS, DEPARTMENTS, ACTIVITY):
        run(rows)
        got = table("user_department_stream").collect()
        assert {r.user_seq: r.department_name for r in got} == departments and len(got) == len(departments)
        for name in ("user_activity_stream", "filtered_user_activity"):
            assert {(r.login_seq, r.user_seq, r.risk_level) for r in table(name).collect()} == activity


def test_only_changes_far_behind_are_stale(spark):
    rows = [(0, at(0)), (1, at(48)), (2, at(24)), (3, at(23.9)), (4, at(50)), (5, at(25))]
    kept = live.changes_in_time(spark.createDataFrame(rows, "seq long, event_time timestamp"))
    assert sorted(r.seq for r in kept.select("seq").collect()) == [0, 1, 2, 4]
