"""Declared schemas of the input tables and the record types they carry.

Tables are always read with these schemas; nothing is inferred. Fields the record
schemas call required may still be null in stored data, so every field is nullable
and the operators decide how nulls count.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, TS, B = (T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(),
                     T.TimestampType(), T.BinaryType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The six fields of a login record, in record order.
LOGIN_FIELDS = ("login_id", "user_id", "login_status", "device", "ip", "login_time")
# The eight fields of a user record, in record order.
USER_FIELDS = ("user_id", "name", "email", "country", "department_id", "salary", "status",
               "created_timestamp")
# The user stream declares seven of the eight user fields (no created_timestamp).
USER_STREAM_FIELDS = USER_FIELDS[:7]

LOGIN_EVENTS = _struct(
    ("login_id", S), ("user_id", S), ("login_status", S), ("device", S), ("ip", S),
    ("login_time", L), ("event_time", TS), ("seq", L), ("topic_partition", I))

USER_EVENTS = _struct(
    ("user_id", S), ("name", S), ("email", S), ("country", S), ("department_id", S),
    ("salary", D), ("status", S), ("created_timestamp", L), ("event_time", TS), ("seq", L))

USER_COMMANDS = _struct(
    ("seq", L), ("event_time", TS), ("op", S), ("user_id", S), ("name", S), ("email", S),
    ("country", S), ("department_id", S), ("salary", D), ("status", S))

TOPIC_LOG = _struct(
    ("key", B), ("value", B), ("topic", S), ("partition", I), ("offset", L), ("timestamp", TS))

DEPARTMENT_CHANGES = _struct(
    ("department_id", S), ("department_name", S), ("department_budget", D),
    ("event_time", TS), ("seq", L))

# The user stream as its declaration reads the user topic: seven record fields (no
# created_timestamp) plus message time and arrival order.
USER_STREAM = _struct(
    ("user_id", S), ("name", S), ("email", S), ("country", S), ("department_id", S),
    ("salary", D), ("status", S), ("event_time", TS), ("seq", L))

COUNTRY_RISK_CHANGES = _struct(
    ("country", S), ("risk_level", S), ("event_time", TS), ("seq", L))

SCHEMA_FIELDS = T.StructType([
    T.StructField("subject", S), T.StructField("version", I), T.StructField("schema_id", I),
    T.StructField("position", I), T.StructField("name", S), T.StructField("type", S),
    T.StructField("has_default", T.BooleanType()), T.StructField("default_value", S),
    T.StructField("aliases", T.ArrayType(S))])

COMPAT_POLICIES = _struct(("subject", S), ("mode", S))

TABLES = {
    "login_events": LOGIN_EVENTS,
    "user_events": USER_EVENTS,
    "user_commands": USER_COMMANDS,
    "topic_log": TOPIC_LOG,
    "department_changes": DEPARTMENT_CHANGES,
    "country_risk_changes": COUNTRY_RISK_CHANGES,
    "schema_fields": SCHEMA_FIELDS,
    "compat_policies": COMPAT_POLICIES,
}

# Derived tables that are published as topics: topic, schema id, and fields in record order. Each
# field holds the column of the same name in lower case.
PUBLISHED_TOPICS = {
    "user_department_stream": ("USER_DEPARTMENT_STREAM", 11, (
        "DEPARTMENT_ID", "USER_ID", "NAME", "SALARY", "DEPARTMENT_NAME", "DEPARTMENT_BUDGET")),
    "filtered_user_activity": ("FILTERED_USER_ACTIVITY", 12, (
        "USER_ID", "LOGIN_ID", "LOGIN_STATUS", "DEVICE", "COUNTRY", "SALARY", "RISK_LEVEL")),
}

# Avro primitive type names used by the registered record schemas, and their Spark types.
AVRO_TYPES = {"string": S, "long": L, "double": D, "int": I, "boolean": T.BooleanType()}
