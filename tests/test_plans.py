"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from eventlens.operators import changelog, enrich, fraud
from eventlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alerts_push_the_status_filter_and_prune_columns(spark, sf001):
    plan = _plan(fraud.fraud_alerts(read_table(spark, sf001, "login_events")))
    assert "EqualTo(login_status,FAILED)" in plan
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas and all("device" not in s and "ip:" not in s for s in schemas)
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan


def test_dimension_versions_are_broadcast(spark, sf001):
    versions = changelog.country_risk_versions(read_table(spark, sf001, "country_risk_changes"))
    df = enrich.user_country_risk(read_table(spark, sf001, "user_events"), versions)
    assert "BroadcastHashJoin" in _plan(df)


def test_interval_join_keys_include_the_time_bucket(spark, sf001):
    df = enrich.interval_join_logins_users(read_table(spark, sf001, "login_events"),
                                           read_table(spark, sf001, "user_events"))
    plan = _plan(df)
    assert "_bucket" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_nested_loop_or_cartesian_joins_in_enrichment(spark, sf001):
    versions = changelog.country_risk_versions(read_table(spark, sf001, "country_risk_changes"))
    alerts = fraud.fraud_alerts(read_table(spark, sf001, "login_events"))
    df = enrich.alerts_with_profile(alerts, read_table(spark, sf001, "user_events"), versions)
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ordered_scans_window_by_block(spark, sf001):
    plan = _plan(fraud.count_changes(read_table(spark, sf001, "login_events")))
    windows = [line for line in plan.split("\n") if "Window [" in line or "Window(" in line]
    assert windows
    for line in windows:
        assert "_blk" in line
