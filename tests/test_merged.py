"""The merged keyed table: few parts, replays without effect, rows that expire."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventlens.sources import merged
from eventlens.sources.merged import FAN, KEEP, MergedTable
from eventlens.streaming import alerts


def _rows(spark, batch_id: int):
    return spark.createDataFrame([(key, batch_id) for key in (batch_id, batch_id // 2, None)], "key long, value long") \
        .dropDuplicates(["key"]).coalesce(1)


def test_many_batches_leave_few_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(merged, "FAN", 4)
    table, want = MergedTable(spark, f"{scratch}/t", ["key"]), {}
    for n in range(4 * 4 + 3):
        table.write(_rows(spark, n), n)
        want |= {r.key: r.value for r in _rows(spark, n).collect()}
    assert {r.key: r.value for r in table.newest().collect()} == want and table.newest().count() == len(want)
    assert [part["level"] for part in table._parts(1 << 63)] == [2, 0, 0, 0]
    assert table.batches() == list(range(n - KEEP + 1, n + 1))
    # What is out of use for some batches is gone; other files are never touched.
    assert len([name for name in os.listdir(f"{scratch}/t/parts") if not name.startswith(".")]) < 3 * 4 + KEEP


def test_a_batch_written_again_changes_nothing(spark, scratch):
    for n in [*range(FAN), FAN - 1, FAN, FAN]:  # the last batch before a merge, and one after, fail and run again
        MergedTable(spark, f"{scratch}/t", ["key"]).write(_rows(spark, n), n)  # as after a restart
    table = MergedTable(spark, f"{scratch}/t", ["key"])
    assert {r.key: r.value for r in table.newest().collect()} == {
        0: 1, 1: 3, 2: 5, 3: 7, 4: 8, 5: 5, 6: 6, 7: 7, 8: 8, None: 8}
    assert table.before(2).count() == 3 and MergedTable(spark, f"{scratch}/none", ["key"]).newest() is None


def test_expired_rows_leave_with_a_merge(spark, scratch):
    table = MergedTable(spark, f"{scratch}/t", ["key"])
    for n in range(FAN):
        table.write(_rows(spark, n), n, F.col("value") >= n - 1)
    assert {r.value for r in table.newest().collect()} == {FAN - 2, FAN - 1}


def test_a_filter_reads_only_its_partitions(spark, scratch):
    table = MergedTable(spark, f"{scratch}/t", ["day", "key"], ("day",))
    for n in range(3):
        rows = [(f"2025-03-0{day}", key, n) for day in (n + 1, 1) for key in range(2)]
        table.write(spark.createDataFrame(rows, "day string, key long, value int").dropDuplicates(["day", "key"])
                    .withColumn("day", F.to_date("day")), n)
    first = table.newest().where(F.col("day") == F.lit("2025-03-01").cast("date"))
    assert sorted((r.key, r.value) for r in first.collect()) == [(0, 2), (1, 2)]
    scans = first._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in scans and table.newest().count() == 6


def test_current_activity_holds_recent_windows(spark, scratch):
    """Invented failed logins on both sides of the limit of a day."""
    end = datetime(2025, 3, 10, 12, 5)
    at = [("now", end), ("edge", end - timedelta(hours=24, minutes=4)),  # window ends at 12:10 the day before
          ("gone", end - timedelta(hours=24, minutes=6)),                # window ends at 12:00 the day before
          ("both", end - timedelta(hours=30)), ("both", end - timedelta(hours=1)), ("both", end - timedelta(hours=1))]
    root, schema = f"{scratch}/job", "seq long, user_id string, event_time timestamp, login_status string"
    for n in range(3):  # in the last batch the same rows arrive again, and one that is late
        batch = [(i, *row, "FAILED") for i, row in enumerate(at) if n == 2 or i % 2 == n]
        batch += [(9, "edge", at[1][1], "FAILED"), (10, "now", end + timedelta(days=9), "SUCCESS")] if n == 2 else []
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        alerts.run_to_end(alerts.start_current_activity(spark.readStream.schema(schema).parquet(f"{scratch}/in"), root))
    assert sorted(map(tuple, alerts.current_activity(spark, root).collect())) == [("both", 1, 2), ("edge", 1, 2), ("now", 1, 1)]
