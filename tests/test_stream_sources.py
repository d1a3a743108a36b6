"""Streams read a table whether it is one file or a folder of files."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventlens.sources.sinks import Snapshots
from eventlens.sources.tables import read_stream, read_stream_folder, read_table, read_user_stream
from eventlens.streaming import alerts, changes, no_grace


def test_folder_tables_stream_whole(spark, sf0001, scratch):
    for name in ("login_events", "user_events"):
        read_table(spark, sf0001, name).repartition(4).write.parquet(f"{scratch}/{name}.parquet")
    for n, base in enumerate((sf0001, scratch)):
        for name, stream in (("login_events", read_stream(spark, base, "login_events")),
                             ("user_events", read_user_stream(spark, base, streaming=True))):
            (stream.writeStream.format("memory").queryName(f"read_{n}_{name}").trigger(availableNow=True)
             .option("checkpointLocation", f"{scratch}/checkpoint_{n}_{name}").start().awaitTermination())
            assert spark.table(f"read_{n}_{name}").count() == read_table(spark, sf0001, name).count()


def test_only_a_missing_snapshot_means_none(spark, scratch):
    assert Snapshots(spark, f"{scratch}/absent").newest() is None
    os.makedirs(f"{scratch}/broken/batch_id=0")
    for name in ("_SUCCESS", "part-0.parquet"):
        with open(f"{scratch}/broken/batch_id=0/{name}", "w") as file:
            file.write("not a table")
    with pytest.raises(Exception):
        Snapshots(spark, f"{scratch}/broken").newest().count()


def test_an_emptied_table_is_empty_and_old_snapshots_go(spark, scratch):
    table = Snapshots(spark, f"{scratch}/table", keep=2)
    for n in range(4):
        table.write(spark.range(3 - n), n)
    assert table.newest().count() == 0 and table.newest().columns == ["id"]
    assert table.before(3).count() == 1 and table.ids() == [2, 3]


def test_alerts_count_a_partition_that_lags_for_days(spark, scratch):
    """Invented logins: partition 1 arrives two batches later and is five days behind."""
    start = datetime(2025, 3, 10, tzinfo=timezone.utc)
    pieces = [[(n, "ahead", start + timedelta(minutes=n), 0) for n in range(3)],
              [(n, "ahead", start + timedelta(minutes=n), 0) for n in range(3, 6)],
              [(n, "behind", start - timedelta(days=5) + timedelta(seconds=n), 1) for n in range(6, 13)]]
    for piece in [*pieces, pieces[2]]:  # the last file arrives twice
        rows = spark.createDataFrame(piece, "seq long, user_id string, event_time timestamp, topic_partition int")
        rows.withColumn("login_status", F.lit("FAILED")).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        for job in (alerts.start_fraud_alerts, no_grace.start_no_grace_alerts, changes.start_count_changes):
            alerts.run_to_end(job(read_stream_folder(spark, f"{scratch}/in", "login_events"), f"{scratch}/{job.__name__}"))
    want = {("ahead", 6), ("behind", 7)}
    for table in (alerts.alert_table(spark, f"{scratch}/start_fraud_alerts"),
                  no_grace.no_grace_alert_table(spark, f"{scratch}/start_no_grace_alerts")):
        assert {(r.user_id, r.failed_count) for r in table.collect()} == want
    counts = changes.count_changes_table(spark, f"{scratch}/start_count_changes")
    assert sorted(r.running_count for r in counts.collect()) == sorted([*range(1, 7), *range(1, 8)])
