"""A one-command-at-a-time model of the user service, to check the Spark fold against."""

from __future__ import annotations

from datetime import datetime, timezone

CREATE_FIELDS = ("name", "email", "country", "department_id", "salary", "status")


def _ms(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(round(ts.timestamp() * 1000))


def run(commands, assign_id):
    """Apply commands (dicts) in seq order. Returns (changelog rows, rejections, table)."""
    table: dict[str, dict] = {}
    changes, refused = [], []
    for c in sorted(commands, key=lambda r: r["seq"]):
        op, uid = c["op"], c["user_id"]
        if op not in ("create", "update", "delete"):
            refused.append((c["seq"], op, uid, "unknown_op"))
            continue
        if op == "create":
            if any(c[f] is None for f in CREATE_FIELDS):
                refused.append((c["seq"], op, uid, "missing_field"))
                continue
            if uid is not None and uid in table:
                refused.append((c["seq"], op, uid, "duplicate_id"))
                continue
            uid = uid if uid is not None else assign_id(c["seq"])
            row = {f: c[f] for f in CREATE_FIELDS}
            row["created_timestamp"] = _ms(c["event_time"])
            table[uid] = row
            changes.append((c["seq"], op, uid, *[row[f] for f in CREATE_FIELDS],
                            row["created_timestamp"]))
            continue
        if uid is None or uid not in table:
            refused.append((c["seq"], op, uid, "not_found"))
            continue
        row = table[uid]
        if op == "update":
            if c["name"] is not None:
                row["name"] = c["name"]
            if c["salary"] is not None and c["salary"] > 0:
                row["salary"] = c["salary"]
            changes.append((c["seq"], op, uid, *[row[f] for f in CREATE_FIELDS],
                            row["created_timestamp"]))
        else:
            del table[uid]
            vals = [row[f] for f in CREATE_FIELDS]
            vals[5] = "DELETED"
            changes.append((c["seq"], op, uid, *vals, _ms(c["event_time"])))
    current = [(uid, *[r[f] for f in CREATE_FIELDS], r["created_timestamp"])
               for uid, r in table.items()]
    return changes, refused, current
