"""Streams that look up what earlier batches brought in stored tables."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from eventlens.streaming import alerts, live
from eventlens.streaming.arrivals import Arrivals


def test_rows_arrive_once_and_stale_ones_never(spark, scratch):
    """Invented rows by batch, as (seq, hours)."""
    start = datetime(2025, 3, 10)
    arrivals = Arrivals(spark, f"{scratch}/rows", "24 hours", "1 hour")
    batches = [([(0, 0), (0, 0), (1, 30), (None, 29)], {(0, 0), (1, 30), (None, 29)}, set()),
               ([(1, 30), (None, 29), (2, 5), (3, 6), (4, None)], {(3, 6)}, {(1, 30), (None, 29)}),
               ([(3, 6), (5, 40)], {(5, 40)}, {(1, 30), (None, 29), (3, 6)})]
    for batch_id, (rows, new, useful) in enumerate(batches):
        frame = spark.createDataFrame([(s, None if h is None else start + timedelta(hours=h)) for s, h in rows],
                                      "seq long, event_time timestamp")
        hours = lambda df: {(r.seq, (r.event_time - start) // timedelta(hours=1)) for r in df.collect()}
        for _ in range(2):  # a batch that is written again changes nothing
            fresh, earlier = arrivals.add(frame, batch_id, arrivals.newest(batch_id))
            assert fresh.count() == len(new) and hours(fresh) == new
            assert (set() if earlier is None else hours(earlier)) == useful


def test_statistics_keep_no_state_in_memory(spark, sf0001, scratch):
    assert alerts.hopping_stats_stream(spark, sf0001, scratch).count()
    assert os.path.isdir(f"{scratch}/checkpoint/commits") and not os.path.isdir(f"{scratch}/checkpoint/state")


def test_enrichment_keeps_no_state_in_memory(spark, sf0001, scratch):
    assert live.live_enrichment(spark, sf0001, scratch).count()
    assert os.path.isdir(f"{scratch}/checkpoint/commits") and not os.path.isdir(f"{scratch}/checkpoint/state")
