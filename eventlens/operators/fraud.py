"""Failed-login windows and fraud alerts.

The alert rule: more than ``threshold`` logins with status exactly ``FAILED`` for one
user inside one epoch-aligned, half-open tumbling window of ``size`` on ``event_time``.
Copies of a message (rows sharing ``seq``) count once; retried sends (new ``seq``) count
separately. Aggregations combine map-side before shuffling on ``(user, window)``, so an
account under attack costs one partial count per task, not one task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import alert_text, tumbling_window
from eventlens.operators.components import components, stored
from eventlens.operators.scans import running_count, running_max_before
from eventlens.sources.tables import distinct_by

WINDOW_SIZE = "10 minutes"
THRESHOLD = 5


def failed_logins(logins: DataFrame, dedupe: bool = True,
                  cols: list[str] | None = None) -> DataFrame:
    """Logins whose status is exactly ``FAILED``; copies of a message kept once.

    The status test is a plain equality, so it reaches the Parquet scan as a pushed
    filter; it runs before deduplication (copies are equal in every column), so only
    failed rows are shuffled. ``cols`` limits the columns kept (with ``seq`` when
    deduplicating; ``dedupe=False`` is for inputs already free of copies).
    """
    failed = logins.where(F.col("login_status") == F.lit("FAILED"))
    if not dedupe:
        return failed if cols is None else failed.select(*cols)
    return distinct_by(failed, "seq", cols=cols)


def with_window(df: DataFrame, size: str = WINDOW_SIZE, ts: str = "event_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``ts``."""
    w = tumbling_window(ts, size)
    return (df.withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end"))
            .drop("_w"))


def windowed_counts(rows: DataFrame, key: str, size: str = WINDOW_SIZE, ts: str = "event_time",
                    out: str = "failed_count") -> DataFrame:
    """Rows per ``key`` and tumbling window: ``key, window_start, window_end, <out>``."""
    return (rows.groupBy(F.col(key), tumbling_window(ts, size).alias("w"))
            .agg(F.count(F.lit(1)).alias(out))
            .select(key, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), out))


def tumbling_failed_counts(logins: DataFrame, size: str = WINDOW_SIZE,
                           dedupe: bool = True) -> DataFrame:
    """Failed logins per user and tumbling window, every window with at least one."""
    failed = failed_logins(logins, dedupe, cols=["user_id", "event_time"])
    return windowed_counts(failed, "user_id", size)


def over_threshold(counts: DataFrame, threshold: int = THRESHOLD,
                   count_col: str = "failed_count") -> DataFrame:
    """Keep groups whose count is strictly greater than ``threshold`` (a HAVING filter)."""
    return counts.where(F.col(count_col) > F.lit(threshold))


def format_alerts(counts: DataFrame, count_col: str = "failed_count") -> DataFrame:
    """Add the alert text built from the count."""
    return counts.withColumn("alert", alert_text(count_col))


def fraud_alerts(logins: DataFrame, size: str = WINDOW_SIZE, threshold: int = THRESHOLD,
                 dedupe: bool = True) -> DataFrame:
    """``user_id, window_start, window_end, failed_count, alert`` for every window over
    the threshold."""
    counts = tumbling_failed_counts(logins, size, dedupe)
    return format_alerts(over_threshold(counts, threshold))


def count_changes(logins: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """The running failed count of each (user, window) after every failed login, in
    ``seq`` order: one row per failed login, as an emit-changes aggregate publishes."""
    failed = with_window(failed_logins(logins, cols=["user_id", "event_time"]), size)
    counted = running_count(failed, ["user_id", "window_start"], "seq", "running_count")
    return counted.select("seq", "user_id", "window_start", "window_end", "running_count")


def fraud_alert_updates(logins: DataFrame, size: str = WINDOW_SIZE,
                        threshold: int = THRESHOLD) -> DataFrame:
    """Every alert update: the failed logins that lift their window's running count
    above the threshold, with the count after each."""
    changes = count_changes(logins, size)
    return (changes.where(F.col("running_count") > F.lit(threshold))
            .withColumnRenamed("running_count", "failed_count")
            .withColumn("alert", alert_text("failed_count")))


def flag_late(logins: DataFrame, size: str = WINDOW_SIZE, grace_ms: int = 0) -> DataFrame:
    """Mark failed logins a no-grace window store drops.

    Per log partition, in ``seq`` order, the stream time before a row is the greatest
    ``event_time`` among earlier failed logins of that partition. A row is late when
    that stream time has reached its window end plus the grace period.
    """
    failed = with_window(failed_logins(logins, cols=["user_id", "topic_partition", "event_time"]),
                         size)
    timed = running_max_before(failed, ["topic_partition"], "seq", "event_time", "_stream_time")
    close = F.col("window_end") + F.expr(f"INTERVAL {int(grace_ms)} MILLISECONDS")
    return (timed.withColumn("is_late", F.coalesce(F.col("_stream_time") >= close, F.lit(False)))
            .drop("_stream_time"))


def fraud_alerts_no_grace(logins: DataFrame, size: str = WINDOW_SIZE,
                          threshold: int = THRESHOLD) -> DataFrame:
    """Alerts counted as a no-grace window store counts them: late failed logins are
    removed before counting."""
    kept = flag_late(logins, size).where(~F.col("is_late"))
    counts = (kept.groupBy("user_id", "window_start", "window_end")
              .agg(F.count(F.lit(1)).alias("failed_count")))
    return format_alerts(over_threshold(counts, threshold))


def total_failed_by_user(counts: DataFrame, retention_start=None) -> DataFrame:
    """Sum of windowed failed counts per user, optionally only windows starting at or
    after ``retention_start`` (a timestamp column or literal)."""
    if retention_start is not None:
        counts = counts.where(F.col("window_start") >= retention_start)
    return counts.groupBy("user_id").agg(F.sum("failed_count").cast("long").alias("total_failed"))


def fraud_activity(logins: DataFrame, user_ids: DataFrame, retention_start=None) -> DataFrame:
    """Total failed logins over all retained windows for every id in ``user_ids`` or in
    the logins, zero when a user has none."""
    totals = total_failed_by_user(tumbling_failed_counts(logins), retention_start)
    ids = user_ids.select("user_id").unionByName(logins.select("user_id")).distinct()
    return (ids.join(totals, "user_id", "left")
            .select("user_id", F.coalesce("total_failed", F.lit(0)).cast("long").alias("total_failed")))


def grouped_counts(df: DataFrame, keys: list[str], out: str = "count",
                   having: int | None = None) -> DataFrame:
    """Rows per group of ``keys`` (an unwindowed GROUP BY), keeping only groups with
    more than ``having`` rows when given (HAVING count > n)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    return counts if having is None else counts.where(F.col(out) > F.lit(having))


def lifetime_failed_over_threshold(logins: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Users with more than ``threshold`` failed logins over the whole input (no windows)."""
    return grouped_counts(failed_logins(logins, cols=["user_id"]), ["user_id"], "failed_count",
                          having=threshold)


def ip_failed_bursts(logins: DataFrame, size: str = WINDOW_SIZE,
                     threshold: int = THRESHOLD) -> DataFrame:
    """Source addresses with more than ``threshold`` failed logins in a tumbling window,
    with the number of distinct accounts those logins targeted."""
    failed = failed_logins(logins.where(F.col("ip").isNotNull()),
                           cols=["user_id", "ip", "event_time"])
    counts = (failed.groupBy(F.col("ip"), tumbling_window("event_time", size).alias("w"))
              .agg(F.count(F.lit(1)).alias("failed_count"),
                   F.count_distinct("user_id").alias("distinct_users"))
              .select("ip", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "failed_count", "distinct_users"))
    return over_threshold(counts, threshold)


def user_window_stats(logins: DataFrame, size: str = WINDOW_SIZE,
                      threshold: int = THRESHOLD) -> DataFrame:
    """Per user: total failed logins, windows over the threshold and the worst window."""
    counts = tumbling_failed_counts(logins, size)
    return counts.groupBy("user_id").agg(
        F.sum("failed_count").cast("long").alias("total_failed"),
        F.count_if(F.col("failed_count") > F.lit(threshold)).cast("long").alias("alert_windows"),
        F.max("failed_count").cast("long").alias("max_window_failed"))


def first_alert_messages(logins: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` alert updates in ``seq`` order as text messages: ``offset`` from 0,
    ``value`` and ``type``. Only these ``n`` rows are numbered in one task."""
    first = fraud_alert_updates(logins).orderBy("seq").limit(n)
    return first.select((F.row_number().over(Window.orderBy("seq")) - 1).cast("int").alias("offset"),
                        F.trim("alert").alias("value"), F.lit("STRING").alias("type"))


def account_takeovers(logins: DataFrame, size_ms: int = 600_000, threshold: int = THRESHOLD) -> DataFrame:
    """Successful logins with more than ``threshold`` failed ones of the same account in the
    ``size_ms`` before them; failures at the same instant don't count.

    Each account is split into time blocks as long as the window. A failure also enters the
    next block, so that a success finds all of its failures in its own block and an account under
    attack spreads over many tasks.
    """
    micros = size_ms * 1000
    success = F.col("login_status") == F.lit("SUCCESS")
    carried = ["login_id", "device", "ip"]
    rows = distinct_by(logins.where(F.col("login_status").isin("SUCCESS", "FAILED")).select(
        "seq", "user_id", "event_time", success.alias("_success"), *[F.when(success, F.col(c)).alias(c) for c in carried]),
        "seq")
    time = F.unix_micros("event_time")
    block = F.floor(time / micros)
    placed = rows.withColumn("_block", F.explode(F.when(F.col("_success"), F.array(block)).otherwise(F.array(block, block + 1))))
    before = Window.partitionBy("user_id", "_block").orderBy(time).rangeBetween(-micros, -1)
    failed = F.coalesce(F.count_if(~F.col("_success")).over(before), F.lit(0)).cast("long")
    return (placed.withColumn("failed_before", failed).where(F.col("_success") & (F.col("failed_before") > threshold))
            .select("seq", "login_id", "user_id", "device", "ip", "event_time", "failed_before"))


def attack_campaigns(logins: DataFrame, size: str = WINDOW_SIZE, threshold: int = THRESHOLD) -> DataFrame:
    """Alerts linked through shared source addresses, one row per campaign.

    Two alerts are linked when their failed logins share an address and their windows start at most ``size``
    apart; a campaign holds all that links connect. An address ties its alerts of one window to the first of
    them, and that one to the first of the window before, so its links grow with its alerts and not with
    their pairs. Output: ``first_window, first_user`` (the least user of that window), ``last_window_end,
    alerts, accounts, addresses, failed_logins``.
    """
    failed = with_window(failed_logins(logins, cols=["user_id", "ip", "event_time"]), size)
    keys = ["user_id", "window_start"]
    alerts = stored(failed.groupBy(*keys, "window_end").agg(F.count(F.lit(1)).alias("failed_count"))
                    .where(F.col("failed_count") > threshold)
                    .withColumn("alert_id", F.monotonically_increasing_id()), "campaign_alerts")
    sources = stored(failed.where(F.col("ip").isNotNull()).select(*keys, "ip").distinct()
                     .join(alerts.select(*keys, "alert_id"), keys).select("ip", "window_start", "alert_id"),
                     "campaign_sources")
    firsts = sources.groupBy("ip", "window_start").agg(F.min("alert_id").alias("first"))
    earlier = Window.partitionBy("ip").orderBy("window_start")  # one row per window that the address was seen in
    near = F.lag("window_start").over(earlier) >= F.col("window_start") - F.expr(f"INTERVAL {size}")
    links = (sources.join(firsts, ["ip", "window_start"]).select(F.col("alert_id").alias("a"), F.col("first").alias("b"))
             .unionByName(firsts.select(F.col("first").alias("a"), F.when(near, F.lag("first").over(earlier)).alias("b"))
                          .where(F.col("b").isNotNull())))
    roots = stored(components(links), "campaign_roots").withColumnRenamed("node", "alert_id")
    campaign = F.coalesce("root", "alert_id").alias("campaign")
    seen = (sources.join(roots, "alert_id", "left").select(campaign, "ip").distinct()
            .groupBy("campaign").agg(F.count(F.lit(1)).alias("addresses")))
    return (alerts.join(roots, "alert_id", "left").select(campaign, *alerts.columns).groupBy("campaign")
            .agg(F.min(F.struct("window_start", "user_id")).alias("first"), F.max("window_end").alias("last_window_end"),
                 F.count(F.lit(1)).alias("alerts"), F.count_distinct("user_id").alias("accounts"),
                 F.sum("failed_count").alias("failed_logins"))
            .join(seen, "campaign", "left")
            .select(F.col("first.window_start").alias("first_window"), F.col("first.user_id").alias("first_user"),
                    "last_window_end", "alerts", "accounts", F.coalesce("addresses", F.lit(0)).cast("long").alias("addresses"),
                    "failed_logins"))
