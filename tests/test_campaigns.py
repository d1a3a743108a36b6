"""Attack campaigns against every pair of alerts compared in Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from eventlens.operators.fraud import attack_campaigns
from eventlens.sources.tables import read_table

WINDOW = timedelta(minutes=10)
START = datetime(2025, 3, 1)


def _expected(rows: list[tuple]) -> list[tuple]:
    counts, ips = Counter(), defaultdict(set)
    for _, user, ip, time, status in set(rows):
        if status == "FAILED":
            key = (user, START + (time - START) // WINDOW * WINDOW)
            counts[key] += 1
            ips[key] |= {ip} - {None}
    alerts = [key for key, n in counts.items() if n > 5]
    label = {a: a for a in alerts}
    links = [(a, b) for a in alerts for b in alerts if ips[a] & ips[b] and abs(a[1] - b[1]) <= WINDOW]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[b] < label[a]:
                label[a], changed = label[b], True
    groups = defaultdict(list)
    for alert in alerts:
        groups[label[alert]].append(alert)
    out = []
    for group in groups.values():
        first, user = min((start, user) for user, start in group)
        out.append((first, user, max(start for _, start in group) + WINDOW, len(group), len({u for u, _ in group}),
                    len(set().union(*[ips[a] for a in group])), sum(counts[a] for a in group)))
    return sorted(out)


def _invented(seed: int) -> list[tuple]:
    """Invented bursts of failed logins from few addresses, with copies and logins without an address."""
    rng, rows = random.Random(seed), []
    for burst in range(60):
        user, start = f"u{rng.randrange(25)}", START + WINDOW * rng.randrange(40)
        pool = [None] if burst % 7 == 0 else [f"10.0.0.{rng.randrange(30)}", f"10.0.0.{rng.randrange(30)}"]
        rows += [(len(rows) + i, user, rng.choice(pool), start + timedelta(seconds=rng.randrange(600)),
                  "FAILED" if rng.random() < 0.9 else "SUCCESS") for i in range(rng.randrange(4, 9))]
    return rows + rows[:20]


SCHEMA = "seq long, user_id string, ip string, event_time timestamp, login_status string"


@pytest.mark.parametrize("seed", [1, 2])
def test_campaigns_match_pairwise_links(spark, seed):
    rows = _invented(seed)
    assert sorted(map(tuple, attack_campaigns(spark.createDataFrame(rows, SCHEMA)).collect())) == _expected(rows)


def test_campaigns_of_stored_logins(spark, sf0001):
    logins = read_table(spark, sf0001, "login_events")
    rows = list(map(tuple, logins.select("seq", "user_id", "ip", "event_time", "login_status").collect()))
    assert sorted(map(tuple, attack_campaigns(logins).collect())) == _expected(rows)
    assert attack_campaigns(spark.createDataFrame([], SCHEMA)).collect() == []
