"""Secrets in texts, with the parts of multipart credentials linked.

Assigned passwords and tokens, access keys and long hexadecimal strings are secrets by
themselves. Account names, opaque strings and endpoints are common and harmless, so these weak
candidates count only near complementary parts: an interval join looks for them within a scope
of ``SCOPE`` characters. Everything here is DataFrame expressions; only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.stored import stored

SCOPE = 200  # characters between the parts of one credential, at most

#: Patterns of secrets, each with the part that must have so many characters at least.
SECRETS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Patterns of weak candidates.
WEAK = {
    "account": (r"""(?i)(?:client_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 1, 3),
    "opaque": (r"[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20),
    "endpoint": (r"""(?i)(?:https?|ftp|jdbc:[a-z]+|mongodb|redis)://[^\x20\x09-\x0D"'<>]+""", 0, 8),
}
KINDS = [*SECRETS, *WEAK]
ROLES = {"access": "account", "account": "account", "endpoint": "endpoint",
         "assign": "secret", "hex": "secret", "opaque": "secret"}
#: Roles of which one must lie near a weak candidate of each role.
COMPLEMENTS = {"account": ["secret"], "secret": ["account"], "endpoint": ["secret", "account"]}


def _matches(kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern, in order: the characters before each since the last, its own, and
    whether it is long enough."""
    # An opaque string mixes letters and digits; a long word does not.
    holds = (lambda x: x.rlike("[0-9]") & x.rlike("[A-Za-z]")) if kind == "opaque" else lambda x: F.lit(True)
    whole = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    parts = whole if group == 0 else F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    between = F.split("text", pattern, -1)
    found = F.transform(F.arrays_zip(whole.alias("whole"), parts.alias("part"),
                                     F.slice(between, F.lit(1), F.size(whole)).alias("before")),
                        lambda m: F.struct(F.lit(kind).alias("kind"), F.length(m["before"]).alias("gap"),
                                           F.length(m["whole"]).alias("length"),
                                           ((F.length(m["part"]) >= least) & holds(m["part"])).alias("holds")))
    return F.when(F.col("text").rlike(pattern), found)


def secret_parts(docs: DataFrame) -> DataFrame:
    """Matches of all patterns in ``docs`` (doc_id, text): doc_id, text_key, kind, start, end.

    Positions count characters, the end is exclusive. Matches of one kind do not overlap.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    lists = F.array(*[F.coalesce(_matches(kind, *rule), F.array()) for kind, rule in (SECRETS | WEAK).items()])
    order = Window.partitionBy("doc_id", "text_key", "kind").orderBy("pos")
    return (keyed.select("doc_id", "text_key", F.explode(lists).alias("found"))
            .select("doc_id", "text_key", F.posexplode("found"))
            .select("doc_id", "text_key", "pos", "col.*")
            .dropDuplicates(["doc_id", "text_key", "kind", "pos"])
            .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(order))
            .where("holds").select("doc_id", "text_key", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def _linked(parts: DataFrame) -> DataFrame:
    """Weak candidates with a complementary part in scope that are not part of a secret."""
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    needs = F.create_map(*[x for k, v in COMPLEMENTS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    parts = parts.withColumn("role", role[F.col("kind")])
    # Candidates lie in every stretch of SCOPE characters that they touch, other parts also in those
    # that their surroundings touch. So any two in scope of each other share a stretch.
    weak = parts.where(F.col("kind").isin(*WEAK)).withColumn("stretch", F.explode(F.sequence(
        F.expr(f"start div {SCOPE}"), F.expr(f"(end - 1) div {SCOPE}")))).alias("weak")
    near = parts.withColumn("stretch", F.explode(F.sequence(
        F.expr(f"greatest(0, start - {SCOPE}) div {SCOPE}"), F.expr(f"(end + {SCOPE}) div {SCOPE}")))).select(
        "doc_id", "text_key", "stretch", F.col("kind").alias("other"), F.col("role").alias("other_role"),
        F.col("start").alias("other_start"), F.col("end").alias("other_end")).alias("near")
    place = F.expr("weak.doc_id <=> near.doc_id and weak.text_key = near.text_key and weak.stretch = near.stretch")
    apart = (F.col("other_end") <= F.col("start")) | (F.col("end") <= F.col("other_start"))
    linked = (apart & F.array_contains(needs[F.col("role")], F.col("other_role"))
              & (F.col("other_start") < F.col("end") + SCOPE) & (F.col("start") < F.col("other_end") + SCOPE))
    overlapped = ~apart & F.col("other").isin(*SECRETS)
    return (weak.join(near, place & (linked | overlapped))
            .groupBy("weak.doc_id", "weak.text_key", "kind", "start", "end")
            .agg(F.bool_or(overlapped).alias("overlapped")).where("not overlapped").drop("overlapped"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with ``spans``: structs of start, order, kind, end.

    ``order`` is the place of the kind in :data:`KINDS`. Spans are sorted by start and order and
    count characters; the spans of SECRETS are all there, those of WEAK only where linked. A null
    or empty text has none; repeated rows have the same ones.
    """
    parts = stored(secret_parts(docs), "secret_parts")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    spans = (parts.where(F.col("kind").isin(*SECRETS)).unionByName(_linked(parts))
             .groupBy("doc_id", "text_key")
             .agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("spans")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key")).alias("rows")
    return (rows.join(spans.alias("found"), F.expr("rows.doc_id <=> found.doc_id and rows.text_key = found.text_key"),
                      "left")
            .select("rows.doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
