"""Ad-hoc SELECT statements over the streams and tables, with a default row limit.

The views: ``login_stream`` and ``user_stream`` (the typed event tables, copies once),
``user_activity_stream`` (logins joined to user events within an hour and to the
country risk at the pair's time), ``filtered_user_activity`` (its high-risk rows),
``user_department_stream`` (user events with their department), ``department_table`` and
``country_risk_table`` (current dimension tables). Spark SQL parses and plans the statement; this module only
refuses anything but a single SELECT over these views and adds ``LIMIT`` when there is none.
"""

from __future__ import annotations

from functools import cache

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import changelog, enrich
from eventlens.sources.sinks import Snapshots, read_batches, write_batch
from eventlens.sources.tables import distinct_by, read_stream, read_table, read_user_stream

DEFAULT_LIMIT = 5

VIEWS = ("login_stream", "user_stream", "user_activity_stream", "filtered_user_activity",
         "user_department_stream", "department_table", "country_risk_table")

#: What a statement's parsed plan may hold. Anything else, such as a command or a script, is refused.
OPERATORS = frozenset((
    "Aggregate", "Distinct", "Except", "Filter", "Generate", "GlobalLimit", "Intersect", "Join", "LateralJoin",
    "LocalLimit", "LocalRelation", "Offset", "OneRowRelation", "Pivot", "Project", "Sample", "Sort", "SubqueryAlias",
    "Union", "UnresolvedHaving", "UnresolvedHint", "UnresolvedInlineTable", "UnresolvedRelation",
    "UnresolvedSubqueryColumnAliases", "UnresolvedTableValuedFunction", "UnresolvedWith", "WithWindowDefinition"))
SUBQUERIES = frozenset(("Exists", "LateralSubquery", "ListQuery", "ScalarSubquery"))
#: Built-in functions that run any method of the cluster's Java classes.
UNSAFE_FUNCTIONS = frozenset(("reflect", "java_method", "try_reflect"))


class RejectedStatement(ValueError):
    """The statement is not a single read-only SELECT."""


def register_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Register the query views over the tables in ``base_dir``; returns their names."""
    logins = distinct_by(read_table(spark, base_dir, "login_events"), "seq")
    users = distinct_by(read_table(spark, base_dir, "user_events"), "seq")
    departments = read_table(spark, base_dir, "department_changes")
    risks = read_table(spark, base_dir, "country_risk_changes")
    activity = enrich.user_activity_stream(
        read_table(spark, base_dir, "login_events"), read_table(spark, base_dir, "user_events"),
        changelog.country_risk_versions(risks))
    views = {
        "login_stream": logins,
        "user_stream": users,
        "user_activity_stream": activity,
        "filtered_user_activity": enrich.high_risk_activity(activity),
        "user_department_stream": enrich.user_department(
            read_user_stream(spark, base_dir), changelog.department_versions(departments)),
        "department_table": changelog.latest_departments(departments),
        "country_risk_table": changelog.latest_country_risks(risks),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


@cache
def _safe_functions(spark: SparkSession) -> frozenset[str]:
    return frozenset(row[0] for row in spark.sql("SHOW SYSTEM FUNCTIONS").collect()) - UNSAFE_FUNCTIONS | {"range"}


def _items(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def _check_function(name: str, functions: frozenset[str]) -> None:
    if name.lower() not in functions:
        raise RejectedStatement(f"the function {name} is not allowed")


def _check_expression(expression, tables: frozenset[str], functions: frozenset[str]) -> None:
    kind = expression.getClass().getSimpleName()
    if kind == "UnresolvedFunction":
        _check_function(".".join(_items(expression.nameParts())), functions)
    elif kind == "UnresolvedGenerator":
        _check_function(expression.name().unquotedString(), functions)
    elif "UnresolvedIdentifier" in kind:  # a function whose name is computed
        raise RejectedStatement("names must be written out")
    elif kind in SUBQUERIES:
        _check_plan(expression.plan(), tables, functions)
    elif "Subquery" in kind and kind != "InSubquery":
        raise RejectedStatement(f"{kind} is not allowed")
    for child in _items(expression.children()):
        _check_expression(child, tables, functions)


def _check_plan(plan, tables: frozenset[str], functions: frozenset[str]) -> None:
    """Refuse a parsed plan that holds anything but the listed operators, safe functions and ``tables``."""
    kind = plan.getClass().getSimpleName().removesuffix("$")
    if kind not in OPERATORS:
        raise RejectedStatement(f"only SELECT statements that read are allowed, not {kind}")
    if kind == "UnresolvedRelation":
        name = ".".join(_items(plan.multipartIdentifier()))
        if name.lower() not in tables:
            raise RejectedStatement(f"there is no view {name}")
    if kind == "UnresolvedTableValuedFunction":
        _check_function(".".join(_items(plan.name())), functions)
    expressions = _items(plan.expressions())
    if kind == "WithWindowDefinition":
        expressions += _items(plan.windowDefinitions().values().toSeq())
    if kind == "UnresolvedWith":  # each part sees those before it
        for relation in _items(plan.cteRelations()):
            _check_plan(relation.productElement(1), tables, functions)
            tables |= {relation.productElement(0).lower()}
    for expression in expressions:
        _check_expression(expression, tables, functions)
    for child in _items(plan.children()):
        _check_plan(child, tables, functions)


def check_select(spark: SparkSession, sql: str) -> str:
    """The statement without a trailing semicolon, if it is one SELECT that only reads :data:`VIEWS`.

    Spark parses the statement, and its plan is checked before anything is resolved or run.
    """
    text = sql.strip().rstrip(";").strip()
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(text)
    except ParseException as error:
        raise RejectedStatement("only one well-formed SELECT statement is allowed") from error
    _check_plan(plan, frozenset(VIEWS), _safe_functions(spark))
    return text


def has_limit(df: DataFrame) -> bool:
    """Whether the statement behind ``df`` limits its own result, as its parsed plan says."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "WithCTE":
        plan = plan.plan()
    return plan.nodeName() in ("GlobalLimit", "LocalLimit")


def run_select(spark: SparkSession, sql: str, default_limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Run one SELECT through Spark SQL; without a LIMIT of its own, at most
    ``default_limit`` rows are returned."""
    text = check_select(spark, sql)
    df = spark.sql(text)
    if not has_limit(df):
        df = df.limit(default_limit)
    return df


# The windowed query of the documentation: failed logins per user and 10-minute window.
EXAMPLE_SELECT = """
SELECT user_id, window.start AS window_start, window.end AS window_end,
       count(*) AS failed_count
FROM login_stream
WHERE login_status = 'FAILED'
GROUP BY user_id, window(event_time, '10 minutes')
ORDER BY failed_count DESC, user_id, window_start
"""


def run_example_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the views over ``base_dir`` and run the documented windowed query with
    the default limit: the five busiest (user, window) failure counts."""
    register_views(spark, base_dir)
    return run_select(spark, EXAMPLE_SELECT)


def register_stream_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Register the same seven views with the event tables read as streams: the event
    and activity views are streaming (copies of a message dropped within a day's watermark),
    the two dimension tables are their current batch tables."""
    from eventlens.streaming.activity import GRACE, activity_rows, activity_stream_rows
    logins = read_stream(spark, base_dir, "login_events")
    users = read_user_stream(spark, base_dir, streaming=True)
    departments = read_table(spark, base_dir, "department_changes")
    risks = read_table(spark, base_dir, "country_risk_changes")
    views = {
        "login_stream": logins.withWatermark("event_time", GRACE).dropDuplicates(["seq", "event_time"]),
        "user_stream": users.withWatermark("event_time", GRACE).dropDuplicates(["seq", "event_time"]),
        "user_activity_stream": activity_stream_rows(
            logins, read_stream(spark, base_dir, "user_events"),
            changelog.country_risk_versions(risks)),
        "filtered_user_activity": activity_rows(
            logins, read_stream(spark, base_dir, "user_events"),
            changelog.country_risk_versions(risks)),
        "user_department_stream": enrich.user_department(
            users.withWatermark("event_time", GRACE).dropDuplicates(["seq", "event_time"]),
            changelog.department_versions(departments), dedupe=False),
        "department_table": changelog.latest_departments(departments),
        "country_risk_table": changelog.latest_country_risks(risks),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_select_stream(spark: SparkSession, sql: str, root: str, mode: str = "append",
                      default_limit: int = DEFAULT_LIMIT, once: bool = True) -> DataFrame:
    """Run one SELECT over streaming views continuously (``once``: until the input is
    read), each micro-batch's output written under ``<root>/rows`` keyed by batch id;
    returns the rows written. Without a trailing LIMIT at most ``default_limit`` rows
    are produced. ``mode`` is the output mode: append for row queries, update or
    complete for aggregates."""
    from eventlens.streaming.alerts import run_to_end
    text = check_select(spark, sql)
    df = spark.sql(text)
    if not df.isStreaming:
        raise RejectedStatement("the statement reads no stream; use run_select")
    if not has_limit(df):
        df = df.limit(default_limit)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/rows", batch_id)

    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    run_to_end(writer.start())
    if not Snapshots(spark, f"{root}/rows").ids():
        return spark.createDataFrame([], df.schema)
    return read_batches(spark, f"{root}/rows")


# A continuous windowed count: the busiest (user, 10-minute window) failure counts.
EXAMPLE_STREAM_SELECT = """
SELECT user_id, window.start AS window_start, window.end AS window_end,
       count(*) AS failed_count
FROM (SELECT * FROM login_stream WHERE login_status = 'FAILED')
GROUP BY user_id, window(event_time, '10 minutes')
ORDER BY failed_count DESC, user_id, window_start
"""


def run_example_select_stream(spark: SparkSession, base_dir: str,
                              root: str | None = None) -> DataFrame:
    """Register the streaming views over ``base_dir`` and run the windowed failed-login
    count continuously in complete mode under the default limit."""
    from eventlens.session import work_dir
    register_stream_views(spark, base_dir)
    root = root or work_dir(spark, "select_stream")
    rows = run_select_stream(spark, EXAMPLE_STREAM_SELECT, root, mode="complete")
    latest = rows.agg({"batch_id": "max"}).collect()[0][0]
    return rows.where(rows.batch_id == latest).drop("batch_id") if latest is not None else rows
