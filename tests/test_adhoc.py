"""Ad-hoc SELECT: only single read-only statements run, with a default limit."""

from __future__ import annotations

import pytest

from eventlens.plans.adhoc import run_select
from eventlens.plans import adhoc


@pytest.mark.parametrize("sql", [
    "DROP TABLE login_stream",
    "SELECT 1; SELECT 2",
    "WITH x AS (SELECT 1) INSERT INTO login_stream SELECT * FROM x",
    "CREATE TABLE t AS SELECT 1",
    "SET spark.sql.shuffle.partitions=1",
    "SELECT TRANSFORM(department_id) USING 'cat' FROM department_table",
    "SELECT reflect('java.lang.System', 'getProperty', 'user.home')",
    "SELECT java_method('java.lang.System', 'getProperty', 'user.home')",
    "SELECT * FROM login_stream WHERE device IN (SELECT try_reflect('java.lang.System', 'getProperty', 'a'))",
    "SELECT sum(seq) OVER w FROM login_stream WINDOW w AS (ORDER BY reflect('java.lang.System', 'getProperty', 'a'))",
    "SELECT * FROM VALUES (reflect('java.lang.System', 'getProperty', 'a'))",
    "SELECT * FROM range(length(reflect('java.lang.System', 'getProperty', 'a')))",
    "SELECT e FROM login_stream LATERAL VIEW explode(array(reflect('java.lang.System', 'getProperty', 'a'))) t AS e",
    "WITH r AS (SELECT reflect('java.lang.System', 'getProperty', 'a')) SELECT 1",
    "SELECT IDENTIFIER('reflect')('java.lang.System', 'getProperty', 'a')",
    "SELECT * FROM IDENTIFIER('login' || '_stream')",
    "SELECT * FROM parquet.`/etc`",
    "SELECT * FROM another_table",
    "SELECT * FROM (WITH hidden AS (SELECT 1) SELECT * FROM hidden) JOIN hidden",
    "SELEC 1",
])
def test_rejects_other_statements(spark, sql):
    with pytest.raises(adhoc.RejectedStatement):
        adhoc.check_select(spark, sql)


@pytest.mark.parametrize("sql", [
    "SELECT 'drop; table' AS x",
    "SELECT user_id, count(*) FILTER (WHERE device IS NULL) AS n FROM login_stream l JOIN user_stream u USING (user_id) "
    "WHERE EXISTS (SELECT 1 FROM department_table) GROUP BY user_id HAVING n > 1 ORDER BY n LIMIT 3",
    "WITH a AS (SELECT 1 AS x), b AS (SELECT x FROM a) SELECT DISTINCT rank() OVER (w) FROM b WINDOW w AS (ORDER BY x)",
    "SELECT window.start, transform(array(1), x -> x + 1) FROM (SELECT window(event_time, '1 hour') AS window FROM Login_Stream)",
    "SELECT e FROM login_stream LATERAL VIEW explode(split(device, '_')) t AS e UNION ALL SELECT * FROM VALUES ('a')",
])
def test_ordinary_selects_pass(spark, sql):
    assert adhoc.check_select(spark, f" {sql}; ") == sql


def test_default_limit_and_views(spark, sf0001):
    names = adhoc.register_views(spark, sf0001)
    assert set(names) == {"login_stream", "user_stream", "user_activity_stream",
                          "department_table", "country_risk_table",
                          "user_department_stream", "filtered_user_activity"}
    assert adhoc.run_select(spark, "SELECT * FROM login_stream").count() == 5
    assert adhoc.run_select(spark, "SELECT * FROM login_stream LIMIT 7").count() == 7
    assert adhoc.run_select(spark, "select * from user_stream limit 2;").count() == 2
    assert adhoc.run_example_select(spark, sf0001).count() == 5


def test_streaming_select_with_limit(spark, sf0001, scratch):
    adhoc.register_stream_views(spark, sf0001)
    rows = adhoc.run_select_stream(
        spark, "SELECT login_id FROM login_stream WHERE login_status = 'FAILED'", f"{scratch}/a")
    assert rows.count() == 5
    top = adhoc.run_example_select_stream(spark, sf0001, f"{scratch}/b").collect()
    batch = adhoc.run_example_select(spark, sf0001).collect()
    assert [r.failed_count for r in top] == [r.failed_count for r in batch]
    with pytest.raises(adhoc.RejectedStatement):
        adhoc.run_select_stream(spark, "SELECT * FROM department_table", f"{scratch}/c")


def test_own_limits_are_found_in_any_form(spark):
    count = lambda text: run_select(spark, text).count()
    assert count("SELECT id FROM range(40) LIMIT 10 OFFSET 5") == 10
    assert count("SELECT id FROM range(40) LIMIT 10 -- comment") == 10
    assert count("WITH r AS (SELECT id FROM range(40)) SELECT id FROM r LIMIT 8") == 8
    assert count("SELECT id FROM (SELECT id FROM range(40) LIMIT 10)") == 5
