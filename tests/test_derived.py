"""Named derived tables: a rerun replaces them and later jobs read them by name."""

from __future__ import annotations

import pytest

from eventlens.operators import enrich
from eventlens.plans.derived import TABLES, refresh_derived_tables
from eventlens.plans.users import count_users, fraud_activity_current_users
from eventlens.sources.published import publish, read_published


def test_refresh_twice_leaves_the_same_tables(spark, sf0001, scratch):
    first = {r.table_name: r.row_count for r in refresh_derived_tables(spark, sf0001, scratch).collect()}
    again = {r.table_name: r.row_count for r in refresh_derived_tables(spark, sf0001, scratch).collect()}
    assert first == again and set(first) == set(TABLES)
    stored = read_published(spark, scratch, "filtered_user_activity")
    activity = read_published(spark, scratch, "user_activity_stream")
    assert sorted(stored.collect()) == sorted(enrich.high_risk_activity(activity).collect())
    users = read_published(spark, scratch, "users")
    assert count_users(spark, sf0001).collect()[0][0] == users.count() == first["users"]
    totals = fraud_activity_current_users(spark, sf0001)
    assert {r.user_id for r in totals.collect()} == {r.user_id for r in users.collect()}


def test_a_published_table_is_replaced_even_by_an_empty_one(spark, scratch):
    for rows in (3, 0):
        assert publish(spark, spark.range(rows), scratch, "numbers").count() == rows
    assert read_published(spark, scratch, "numbers").count() == 0
    with pytest.raises(LookupError):
        read_published(spark, scratch, "letters")
