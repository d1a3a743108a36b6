"""Hopping-window login statistics and first-rows limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import hopping_window, status_is
from eventlens.sources.tables import distinct_by


def hopping_login_stats(logins: DataFrame, size: str = "30 minutes",
                        advance: str = "5 minutes", dedupe: bool = True) -> DataFrame:
    """Failed and successful logins per user in hopping windows.

    Each login falls in ``size / advance`` windows (Spark expands every row once per
    window before a partial aggregation, so the shuffle carries one partial count per
    task and group). A login with another or null status still makes its windows appear.
    """
    cols = ["user_id", "login_status", "event_time"]
    rows = distinct_by(logins, "seq", cols=cols) if dedupe else logins
    return (rows.groupBy(F.col("user_id"), hopping_window("event_time", size, advance).alias("w"))
            .agg(F.count_if(status_is("login_status", "FAILED")).alias("fail_count"),
                 F.count_if(status_is("login_status", "SUCCESS")).alias("success_count"))
            .select("user_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "fail_count", "success_count"))


def first_distinct(df: DataFrame, n: int, order: list[str], key: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` where rows sharing ``key`` are copies (kept once).

    A top-k (TakeOrderedAndProject): every task keeps its own smallest rows, and only those few reach the
    caller, where copies are dropped. So the table is scanned once and never shuffled. Only where
    more than half of the first rows are copies, a wider top-k follows.
    """
    ordering = [F.col(c).asc_nulls_last() for c in order]
    take = 2 * max(n, 1)
    while True:
        rows = df.orderBy(*ordering).limit(take).collect()
        first = {}
        for row in rows:
            first.setdefault(tuple(row[k] for k in key), row)
        if len(rows) < take or len(first) >= n:
            return df.sparkSession.createDataFrame(list(first.values())[:n], df.schema)
        take *= 4


def first_rows(df: DataFrame, n: int = 5, order: tuple[str, ...] = ("seq",),
               dedupe_key: str | None = "seq") -> DataFrame:
    """The first ``n`` rows in ``order`` (a total order makes the limit deterministic);
    with ``dedupe_key``, copies sharing that key count once."""
    if dedupe_key:
        return first_distinct(df, n, list(order), [dedupe_key])
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
