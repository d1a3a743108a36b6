"""Enrichment joins: users with departments and country risk, logins with users.

- Stream-table joins match each event to the dimension version valid at the event's
  time (:func:`eventlens.operators.changelog.as_of_join`), left or inner.
- The login-user join pairs every login with every user event of the same user at
  most ``within`` apart (an interval join). Both sides are bucketed by time so that an
  account with a huge number of logins still splits over many tasks: a login in bucket
  ``b`` meets copies of user events from buckets ``b - 1``, ``b`` and ``b + 1``, and the
  exact bound is checked after the equi-join on ``(user_id, bucket)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import status_is, utc_date
from eventlens.operators.changelog import as_of_join, as_of_lookup
from eventlens.sources.tables import distinct_by

HOUR_MS = 3_600_000
MIN_SALARY = 100_000.0


def user_department(user_events: DataFrame, department_versions: DataFrame,
                    how: str = "left", dedupe: bool = True) -> DataFrame:
    """Each user event with the department version valid at its time.

    Output: ``seq, department_id, user_id, name, salary, department_name,
    department_budget, event_time``; with ``how="left"`` an event without a valid
    version keeps its row with null department values.
    """
    cols = ["department_id", "user_id", "name", "salary", "event_time"]
    users = (distinct_by(user_events, "seq", cols=cols) if dedupe
             else user_events.select("seq", *cols))
    joined = as_of_join(users, department_versions, "department_id", "department_id",
                        F.col("event_time"), how=how,
                        columns=["department_name", "department_budget"], prefix="d_")
    return joined.select("seq", "department_id", "user_id", "name", "salary",
                         "department_name", "department_budget", "event_time")


def user_department_inner(user_events: DataFrame, department_versions: DataFrame) -> DataFrame:
    """Users whose department has a version valid at the event's time:
    ``seq, name, salary, department_name, department_budget``."""
    return user_department(user_events, department_versions, how="inner").select(
        "seq", "name", "salary", "department_name", "department_budget")


def user_country_risk(user_events: DataFrame, risk_versions: DataFrame) -> DataFrame:
    """User events with the risk level of their country valid at the event's time
    (inner join): ``seq, name, country, salary, risk_level``."""
    users = distinct_by(user_events, "seq", cols=["name", "country", "salary", "event_time"])
    joined = as_of_join(users, risk_versions, "country", "country", F.col("event_time"),
                        how="inner", columns=["risk_level"], prefix="r_")
    return joined.select("seq", "name", "country", "salary", "risk_level")


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str,
                  right_time: str, within_ms: int = HOUR_MS) -> DataFrame:
    """Inner join of rows with equal ``key`` whose times are at most ``within_ms`` apart,
    both bounds inclusive. Column names of the two sides must not clash (apart from
    ``key``, which appears once)."""
    micros = within_ms * 1000
    lb = left.withColumn("_bucket", F.floor(F.unix_micros(F.col(left_time)) / micros))
    rb = (right.withColumnRenamed(key, "_rkey")
          .withColumn("_rb", F.floor(F.unix_micros(F.col(right_time)) / micros))
          .withColumn("_bucket", F.explode(F.array(F.col("_rb") - 1, F.col("_rb"),
                                                   F.col("_rb") + 1)))
          .drop("_rb"))
    gap = F.expr(f"INTERVAL {int(within_ms)} MILLISECONDS")
    cond = ((lb[key] == rb["_rkey"]) & (lb["_bucket"] == rb["_bucket"])
            & (rb[right_time] >= lb[left_time] - gap) & (rb[right_time] <= lb[left_time] + gap))
    return lb.join(rb, cond, "inner").drop("_bucket", "_rkey")


def login_user_pairs(logins: DataFrame, user_rows: DataFrame, within_ms: int = HOUR_MS,
                     user_seq: str = "user_seq") -> DataFrame:
    """Pair each login (copies once) with every user row of the same user within
    ``within_ms``. ``user_rows`` carries ``user_id, seq, event_time, country, salary,
    status`` plus any other columns to keep."""
    l = distinct_by(logins, "seq", cols=["user_id", "login_id", "login_status", "device",
                                         "event_time"]).select(
        F.col("seq").alias("login_seq"), "user_id", "login_id", "login_status", "device",
        F.col("event_time").alias("login_time"))
    u = user_rows.select(F.col("seq").alias(user_seq), F.col("user_id").alias("u_user_id"),
                         "country", "salary", "status", F.col("event_time").alias("user_time"))
    pairs = interval_join(l, u.withColumnRenamed("u_user_id", "user_id"), "user_id",
                          "login_time", "user_time", within_ms)
    return pairs


def _user_side(user_events: DataFrame) -> DataFrame:
    return distinct_by(user_events, "seq", cols=["user_id", "country", "salary", "status",
                                                 "event_time"])


def interval_join_logins_users(logins: DataFrame, user_events: DataFrame,
                               within_ms: int = HOUR_MS) -> DataFrame:
    """Every (login, user event) pair of one user at most an hour apart."""
    pairs = login_user_pairs(logins, _user_side(user_events), within_ms)
    return pairs.select("login_seq", "user_seq", "user_id", "login_id", "login_status",
                        "device", "country", "salary", "status", "login_time", "user_time")


def user_activity(pairs: DataFrame, risk_versions: DataFrame,
                  user_seq: str = "user_seq") -> DataFrame:
    """Login-user pairs timed at the later of their two times, joined (inner) to the
    country risk valid at that time."""
    timed = pairs.withColumn("event_time", F.greatest("login_time", "user_time"))
    joined = as_of_join(timed, risk_versions, "country", "country", F.col("event_time"),
                        how="inner", columns=["risk_level"], prefix="r_")
    return joined.select("login_seq", user_seq, "user_id", "login_id", "login_status",
                         "device", "country", "salary", "risk_level", "event_time")


def user_activity_stream(logins: DataFrame, user_events: DataFrame, risk_versions: DataFrame,
                         within_ms: int = HOUR_MS) -> DataFrame:
    """Logins joined to user events within an hour, then to the country risk current at
    the pair's time."""
    pairs = login_user_pairs(logins, _user_side(user_events), within_ms)
    return user_activity(pairs, risk_versions)


def enriched_logins(logins: DataFrame, user_events: DataFrame, department_versions: DataFrame,
                    risk_versions: DataFrame) -> DataFrame:
    """Every login (copies once) with its user's latest profile at that moment, and the department and country
    risk valid then. Whatever isn't found is null; ``profile_seq`` names the user event."""
    rows = distinct_by(logins, "seq", cols=["login_id", "user_id", "login_status", "device", "ip", "event_time"])
    profile = ["profile_seq", "name", "country", "department_id", "salary", "status"]
    users = (distinct_by(user_events, "seq", cols=["user_id", *profile[1:], "event_time"])
             .withColumn("profile_seq", F.col("seq")))
    known = as_of_lookup(rows, users, "user_id", F.col("event_time"), profile)
    placed = as_of_join(known, department_versions, "department_id", "department_id", F.col("event_time"),
                        columns=["department_name", "department_budget"], prefix="d_")
    return as_of_join(placed, risk_versions, "country", "country", F.col("event_time"), columns=["risk_level"],
                      prefix="r_").select("seq", "login_id", "user_id", "login_status", "device", "ip", "event_time",
                                          *profile, "department_name", "department_budget", "risk_level")


def off_corporate_failure() -> Column:
    """Condition on a login: FAILED on a device other than CORPORATE_DEVICE."""
    return (F.col("login_status") == F.lit("FAILED")) & (F.col("device") != F.lit("CORPORATE_DEVICE"))


def paid_over(min_salary: float = MIN_SALARY) -> Column:
    """Condition on a user record: a salary above ``min_salary``."""
    return F.col("salary") > F.lit(min_salary)


def is_high_risk(min_salary: float = MIN_SALARY) -> Column:
    """Condition on activity: salary above ``min_salary``, risk HIGH, a FAILED login, and a
    device other than CORPORATE_DEVICE (exact text; null when a null leaves it open)."""
    return paid_over(min_salary) & (F.col("risk_level") == F.lit("HIGH")) & off_corporate_failure()


def high_risk_activity(activity: DataFrame, min_salary: float = MIN_SALARY) -> DataFrame:
    """The activity rows that are high-risk; a null in any field of the condition drops the row."""
    return activity.where(is_high_risk(min_salary))


def alerts_with_profile(alerts: DataFrame, user_events: DataFrame,
                        risk_versions: DataFrame) -> DataFrame:
    """Each alert with the user's profile from the latest user event strictly before the
    window end (ties on time: greater ``seq``), and the risk of that profile's country
    valid at the window end (left joins: missing values stay null)."""
    profile_cols = ["name", "country", "department_id", "salary", "status"]
    # Few users have alerts; only their events are worth ordering.
    users = distinct_by(user_events.join(alerts.select("user_id").distinct(), "user_id", "left_semi"),
                        "seq", cols=["user_id", *profile_cols, "event_time"])
    # Strictly before window_end: the latest event at or before one microsecond earlier.
    before_end = F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")
    with_profile = as_of_lookup(alerts, users, "user_id", before_end, profile_cols)
    with_risk = as_of_join(with_profile, risk_versions, "country", "country",
                           F.col("window_end"), how="left", columns=["risk_level"], prefix="r_")
    return with_risk.select("user_id", "window_start", "window_end", "failed_count", "name",
                            "country", "department_id", "salary", "status", "risk_level")


def department_alert_summary(enriched_alerts: DataFrame, departments: DataFrame) -> DataFrame:
    """Alerts per department id (null ids form one group) with the department's current
    name and budget."""
    per_dept = enriched_alerts.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("alert_windows"),
        F.count_distinct("user_id").alias("alerted_users"),
        F.sum("failed_count").cast("long").alias("failed_total"))
    d = departments.select(F.col("department_id").alias("_d_id"), "department_name",
                           "department_budget")
    return (per_dept.join(d, per_dept["department_id"] == d["_d_id"], "left")
            .select("department_id", "alert_windows", "alerted_users", "failed_total",
                    "department_name", "department_budget"))


def daily_activity_by_risk(activity: DataFrame) -> DataFrame:
    """Per UTC day and risk level: distinct logins, distinct failed logins, distinct
    users of the enriched activity."""
    return (activity.withColumn("day", utc_date("event_time"))
            .groupBy("day", "risk_level")
            .agg(F.count_distinct("login_seq").alias("logins"),
                 F.count_distinct(F.when(status_is("login_status", "FAILED"),
                                         F.col("login_seq"))).alias("failed_logins"),
                 F.count_distinct("user_id").alias("users")))


def department_activity_daily(counts: DataFrame, user_events: DataFrame, departments: DataFrame,
                              threshold: int = 5) -> DataFrame:
    """Failed-login windows (``user_id, window_start, window_end, failed_count``) per UTC day and
    the department that the user's latest event before the window's end names (null ids form one
    group), with the windows over ``threshold`` and the users they alert."""
    users = distinct_by(user_events, "seq", cols=["user_id", "department_id", "event_time"])
    before_end = F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")
    alerted = F.col("failed_count") > F.lit(threshold)
    daily = (as_of_lookup(counts, users, "user_id", before_end, ["department_id"])
             .groupBy(utc_date("window_start").alias("day"), "department_id")
             .agg(F.sum("failed_count").cast("long").alias("failed_logins"),
                  F.count_if(alerted).cast("long").alias("alert_windows"),
                  F.count_distinct(F.when(alerted, F.col("user_id"))).alias("alerted_users")))
    names = departments.select("department_id", "department_name")
    return daily.join(names, "department_id", "left").select(
        "day", "department_id", "department_name", "failed_logins", "alert_windows", "alerted_users")


def department_payroll(user_events: DataFrame, departments: DataFrame) -> DataFrame:
    """Live users and the sum of their salaries per department, with the share of its budget.

    A user is live unless the latest record is DELETED. Departments without live users and ids
    without a department row are kept; live users without a department form one group.
    """
    latest = F.max_by(F.struct("department_id", "salary", "status"), F.col("seq"))
    live = (user_events.groupBy("user_id").agg(latest.alias("_u")).select("_u.*")
            .where(~F.col("status").eqNullSafe("DELETED")))
    totals = live.groupBy(F.col("department_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("salary").alias("payroll"))
    payroll = F.coalesce("payroll", F.lit(0.0))
    return departments.join(totals, F.col("department_id") == F.col("_id"), "full").select(
        F.coalesce("department_id", "_id").alias("department_id"), "department_name", "department_budget",
        F.coalesce("users", F.lit(0)).cast("long").alias("users"), payroll.alias("payroll"),
        F.try_divide(payroll, F.col("department_budget")).alias("budget_share"))
