"""Shared lines against a plain version on invented rows."""

from __future__ import annotations

import re
import string

import pytest
from pyspark.sql import functions as F

from eventlens.llm.line_repeats import drop_shared_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
FOOTER = "All rights are reserved by the makers of this invented page."
ACCENTED = "ÀÉ Diese erfundene Zeile hat genug Zeichen für den Vergleich"
SHORT = "Back to the start"


def _rows() -> list[tuple]:
    rows = [(i, f"Text {i}\n\t{FOOTER.upper() if i % 2 else FOOTER}\x0b \n{SHORT}\n") for i in range(7)]
    rows += [(10 + i, f"{ACCENTED if i else ACCENTED.lower()}\n{ACCENTED}") for i in range(5)]
    # Lines that too few documents hold, one of them many times in one text.
    rows += [(20, "\n".join(["This line stands many times in a single document only."] * 9)), (21, "x" * 40)]
    rows += [(i, "y" * 40 + "\n\n") for i in range(22, 26)]
    rows += [(30, None), (31, ""), (32, "\n"), (33, "\n".join(f"Line {i} of a long text, {FOOTER}" for i in range(20_000)))]
    # Repeated rows and rows without an id.
    rows += [(40, f"{'z' * 45}\nlast")] * 5 + [(None, "n" * 50 + "\nown words")] * 5 + [(None, FOOTER), (None, None)]
    return rows


def _expected(rows: list[tuple]) -> list[tuple]:
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(LOWER)
    holders: dict[str, list] = {}
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            ids = holders[key(line)]
            last = max((i for i in ids if i is not None), default=None)
            if len(key(line)) < 40 or len(ids) < 5 or doc_id == last:
                kept.append(line)
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_shared_lines_match_a_plain_version(spark):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string").withColumn("lines", F.lit("a clashing name"))
    order = lambda row: (row[0] is None, row[0] or 0, row[3])
    assert sorted(map(tuple, drop_shared_lines(docs.repartition(3)).collect()), key=order) == sorted(
        _expected(_rows()), key=order)


@pytest.mark.parametrize("least_docs, gone", [(2, 1), (3, 0)])
def test_threshold_counts_documents(spark, least_docs, gone):
    docs = spark.createDataFrame([(1, FOOTER), (2, f"{FOOTER}\n{FOOTER}")], "doc_id long, text string")
    assert {r["doc_id"]: r["n_dropped"] for r in drop_shared_lines(docs, least_docs=least_docs).collect()} == {1: gone, 2: 0}


def test_no_documents(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
