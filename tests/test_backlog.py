"""A backlog of many files, read in order in many batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventlens.operators import fraud, users
from eventlens.sources.tables import read_table
from eventlens.streaming import backlog, changes, history, no_grace, tables
from eventlens.streaming.backlog import catch_up, file_groups, write_in_order


@pytest.fixture(scope="module")
def many_files(spark, sf0001, tmp_path_factory):
    """The login and command tables in ten files each, the last rows written first."""
    base = str(tmp_path_factory.mktemp("many"))
    for name in ("login_events", "user_commands"):
        rows, path = read_table(spark, sf0001, name), f"{base}/{name}.parquet"
        edge = rows.agg(F.percentile("seq", 0.5)).first()[0]
        write_in_order(rows.where(F.col("seq") > edge), base, name, 5)
        rows.where(F.col("seq") <= edge).repartitionByRange(5, "seq").write.mode("append").parquet(path)
    return base


def _batches(root: str) -> int:
    return len([name for name in os.listdir(f"{root}/checkpoint/commits") if name.isdigit()])


def test_many_batches_give_the_result_of_one(spark, many_files, scratch):
    jobs = [(changes.start_count_changes, "login_events", changes.count_changes_table, fraud.count_changes),
            (no_grace.start_no_grace_alerts, "login_events", no_grace.no_grace_alert_table, fraud.fraud_alerts_no_grace),
            (tables.start_current_users, "user_commands", tables.current_users_table,
             lambda commands: users.live_rows(users.merge_changes(None, users.user_changelog(commands))))]
    for start, name, table, batch in jobs:
        root = f"{scratch}/{start.__name__}"
        catch_up(spark, many_files, name, lambda rows: start(rows, root), files=3)
        assert _batches(root) == 4
        want = batch(read_table(spark, many_files, name))
        got = table(spark, root).select(*want.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_files_that_overlap_stay_together(spark, scratch):
    for n, seqs in enumerate([(8, 9), (0, 3), (2, 5), (5, 6), (7, 7)]):
        spark.createDataFrame([(s,) for s in seqs], "seq long").coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    groups = file_groups(spark, f"{scratch}/t", files=1)
    assert [len(group) for group in groups] == [3, 1, 1]
    assert [len(group) for group in file_groups(spark, f"{scratch}/t", files=4)] == [4, 1]
    assert file_groups(spark, f"{scratch}/t") == [sum(groups, [])]


def test_history_gives_every_earlier_state(spark, sf0001, scratch):
    root = f"{scratch}/job"
    rows = history.window_count_history(spark, sf0001, root).collect()
    logins = read_table(spark, sf0001, "login_events")
    steps = sorted({(r.batch, r.through_seq) for r in rows})
    assert len(steps) == history.BATCHES and steps[-1][1] == logins.agg(F.max("seq")).first()[0]
    assert len({(r.batch, r.user_id, r.window_start) for r in rows}) == len(rows)
    stored = history.count_history(spark, root)
    for batch, through in steps[::2] + steps[-1:]:
        want = fraud.tumbling_failed_counts(logins.where(F.col("seq") <= through))
        got = history.counts_after(stored, batch).select(*want.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    # A restart has nothing left to read and changes nothing.
    backlog.catch_up(spark, f"{root}/in_order", "login_events", lambda r: history.start_count_history(r, root), files=1)
    assert sorted(history.count_history(spark, root).collect()) == sorted(rows)
