"""Corpus operators against brute force on small invented rows, odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm.credentials import COMPLEMENTS, ROLES, SCOPE, SECRETS, WEAK, find_secrets, secret_parts, spans_text
from eventlens.llm.decontamination import contaminated, tile
from eventlens.llm.html_blocks import read_blocks
from eventlens.llm.html_text import article_texts, train_labeller
from eventlens.llm.languages import DIMENSIONS, fit_languages, identify_languages, trigram_counts
from eventlens.llm.mixing import in_training_order, mix_sources, word_count
from eventlens.llm.near_duplicates import near_duplicates
from eventlens.llm import neighbours
from eventlens.llm.neighbours import nearest_neighbours
from eventlens.llm.repeats import remove_repeats
from eventlens.llm.scoring import score_texts
from eventlens.llm.sharding import byte_shards, text_size

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _invented_rows() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, nulls, an empty and a long text."""
    rng = random.Random(3)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    base, passage = text(180), text(70)
    rows = [(i, " ".join(text(rng.randrange(3, 200))), f"s{i % 3}") for i in range(40)]
    for i in range(40, 60):
        copy = list(base)
        for _ in range(i % 6):
            copy[rng.randrange(len(copy))] = "changed"
        rows.append((i, "  ".join(copy), "s0"))
    rows += [(60 + i, " ".join(text(20) + passage + text(9)), None) for i in range(5)]
    return rows + [rows[45], rows[3], (70, None, "s1"), (71, "", "s1"), (72, " \n", None), (73, "One two", "s2"),
                   (74, "one TWO", "s2"), (75, " ".join(text(20_000)), "s2")]


@pytest.fixture(scope="module")
def docs(spark):
    return (spark.createDataFrame(_invented_rows(), "doc_id long, text string, source string")
            .withColumn("size", F.lit("a column with a clashing name"))).repartition(3)


def test_near_duplicates_match_brute_force(docs):
    rows, sets = _invented_rows(), []
    for _, text, _ in rows:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = [row[0] for row in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and label[i] != label[j] and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    want = sorted((row[0], len(s), c) for row, s, c in zip(rows, sets, label))
    assert sorted(map(tuple, near_duplicates(docs).collect())) == want


def test_repeats_match_brute_force(docs):
    rows, first = [(i, WORDS.findall(t or "")) for i, t, _ in _invented_rows()], {}
    for i, words in rows:
        for k in range(len(words) - 49):
            window = tuple(words[k:k + 50])
            first[window] = min(i, first.get(window, i))
    want = []
    for i, words in rows:
        gone = {k + n for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for n in range(50)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((i, len(words), len(gone), hashlib.sha256(left.encode()).hexdigest(), left))
    assert sorted(map(tuple, remove_repeats(docs).collect())) == sorted(want)


def test_shards_are_contiguous_and_near_equal(docs):
    rows = byte_shards(docs.select("doc_id", text_size(F.col("text")).alias("size")).where("doc_id < 70"), ["doc_id"], 4).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert len(rows) == 67 and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert [r["shard"] for r in sorted(rows, key=lambda r: r["doc_id"])] == sorted(r["shard"] for r in rows)
    for s in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))


def test_mix_meets_its_targets(docs):
    rows = mix_sources(docs.drop("size")).collect()
    total = sum(len(WORDS.findall(t or "")) for _, t, _ in _invented_rows())
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert sum(r["taken"] for r in rows if r["source"] == source) == pytest.approx(target, abs=1)
    assert all(0 <= r["taken"] <= 2 * r["size"] and 0 <= r["position"] <= 1 for r in rows)


def test_the_mix_is_in_order_of_training(docs):
    rows = in_training_order(mix_sources(docs.drop("size"))).collect()
    assert [r["position"] for r in rows] == sorted(r["position"] for r in rows) and len(rows) == len(_invented_rows())
    counted = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    again = mix_sources(counted, F.col("words")).select("doc_id", "taken", "position").collect()
    assert sorted(map(repr, map(tuple, again))) == sorted(repr((r["doc_id"], r["taken"], r["position"])) for r in rows)


def test_languages_of_unseen_texts(spark):
    rng, kinds = random.Random(1), {"xa": ["ba", "lo", "mi", "ta"], "xb": ["sch", "ung", "er", "ik"]}
    text = lambda lang: " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(30))
    model = fit_languages(spark.createDataFrame([(text(x), x) for x in kinds for _ in range(20)], "text string, lang string"))
    rows = [(i, text(x), x) for i, x in enumerate([*kinds] * 10)] + [(90, None, "und"), (91, "12 -", "und"), (92, "", "und")]
    got = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model, ["doc_id", "lang"])
    assert all(r["lang"] == r["lang_pred"] and r["rejected"] == (r["lang"] == "und") for r in got.collect())


def test_foreign_scripts_and_random_letters_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 0")
    model = fit_languages(docs.where("doc_id % 4 <> 0"))
    clean = identify_languages(docs.where("doc_id % 4 = 0"), model, ["doc_id", "text"]).where(r"text rlike '\\p{L}'")
    assert clean.count() > 100 and clean.where("rejected").count() == 0
    rng = random.Random(4)  # the texts below are invented for this test
    letters = {"latin": "abcdefghijklmnopqrstuvwxyz    ", "greek": "αβγδεζηθικλμνξοπρστυφχψω    ",
               "cyrillic": "абвгдежзийклмнопрстуфхцчшщъыьэюя    ", "chinese": [chr(i) for i in range(0x4E00, 0x6000)]}
    rows = [(kind, n, "".join(rng.choices(some, k=n))) for kind, some in letters.items() for n in (200, 1000, 5000) for _ in range(10)]
    strange = identify_languages(spark.createDataFrame(rows, "kind string, n long, text string"), model, ["kind", "n"])
    assert strange.where("not rejected").collect() == []


def test_copies_do_not_fill_the_language_sample(spark):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(20)) for _ in range(6)]
    labelled = spark.createDataFrame([(t, "xa") for t in texts for _ in range(10)], "text string, lang string")
    cosines = fit_languages(labelled, sample=6, centroids=6).nearest(pa.array(texts))[1]
    assert cosines == pytest.approx(1, abs=1e-3)
    found = 10 * (trigram_counts(pa.array(texts)) > 0).sum(axis=0)
    idf = fit_languages(labelled, sample=2).idf
    assert len(idf) == DIMENSIONS and idf == pytest.approx(np.log(61 / (1 + found)) + 1, rel=1e-5)


def test_secrets_and_linked_parts(spark):
    # The credentials are invented for this test.
    key, opaque = "AKIA" + "ABCD1234" * 2, "Zx9" * 8
    rows = [(1, f'é token = "abcdef12", {key}'), (2, f"login: someone {opaque}"), (3, f"only {opaque} here"), (4, None)]
    got = dict(find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", spans_text(F.col("spans"))).collect())
    assert got == {1: "assign:2:19,access:22:42", 2: "account:0:14,opaque:15:39", 3: "", 4: ""}


def test_links_match_brute_force_wherever_the_parts_stand(spark):
    # The credentials are invented for this test.
    texts = []
    for before in range(0, 400, 30):
        for length in (24, 450, 900):
            opaque = ("Zx9" * length)[:length]
            texts += [f"{'. ' * (before // 2)}{part}" for gap in (2, 190, 198, 202) for part in (
                f"{opaque}{' ' * gap}login: someone", f"login: someone{' ' * gap}{opaque}",
                f"login: someone http://x.example/{'a/' * (length // 2)}?token=abcdef12{' ' * gap}{opaque}")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = {i: [] for i in range(len(texts))}
    for r in secret_parts(docs).collect():
        parts[r["doc_id"]].append((r["start"], r["end"], r["kind"]))
    want = {}
    for i, found in parts.items():
        want[i] = {p for p in found if p[2] in SECRETS}
        for start, end, kind in (p for p in found if p[2] in WEAK):
            apart = [p for p in found if p[1] <= start or end <= p[0]]
            if (all(p in apart for p in found if p[2] in SECRETS)
                    and any(ROLES[k] in COMPLEMENTS[ROLES[kind]] and s < end + SCOPE and start < e + SCOPE for s, e, k in apart)):
                want[i].add((start, end, kind))
    got = {r["doc_id"]: sorted((s["start"], s["end"], s["kind"]) for s in r["spans"]) for r in find_secrets(docs).collect()}
    assert got == {i: sorted(spans) for i, spans in want.items()}


def test_reordered_benchmark_passages_are_found(spark):
    item = [f"t{i}" for i in range(40)]
    rows = [(1, " ".join(["x", *item[20:], "y", *item[:20], "z"])), (2, " ".join(item[:10])), (3, "clean text"), (4, None)]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id long, text string")
    got = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"], r["tiles"]) for r in got] == [(1, 7, 1.0, 2)]
    assert tile([(0, 5), (1, 6), (1, 20)], 5) == [(0, 5, 6)]


def test_exact_neighbours_at_factor_one(spark):
    x = np.random.default_rng(2).standard_normal((400, 12))
    x[50:90] = x[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [0.0] * 12), (402, [float("nan")] * 12)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(frame, F.col("vec_id") % 50 == 0, factor=1.0, shard_vectors=150).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for q in range(0, 400, 50):
        order = [i for i in np.lexsort((np.arange(400), -(unit @ unit[q]).round(12))) if i != q][:5]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == order


def test_neighbours_of_one_direction_go_by_id(spark):
    """Invented vectors that differ in length only, under ids in any order and with repeated rows."""
    rng = np.random.default_rng(4)
    x, lengths = rng.normal(size=8), rng.permutation(20) * 0.37 + 0.1
    rows = [(100 + i, [float(v) for v in x * n]) for i, n in enumerate(lengths)] * 2
    rows += [(i, [float(v) for v in rng.normal(size=8)]) for i in range(1, 60)] + [(0, [float(v) for v in x + 0.01])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    for shard_vectors in (20, 1000):
        got = nearest_neighbours(frame, F.col("vec_id").isin(0, 103), factor=1.0, shard_vectors=shard_vectors).collect()
        near = {q: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 103)}
        assert near == {0: [100, 101, 102, 103, 104], 103: [100, 101, 102, 104, 105]}


def test_trees_are_searched_where_they_are_built(spark, monkeypatch):
    """Shards and groups of queries form a grid: nothing is joined, and every query meets every shard once."""
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 7)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 3)
    x = np.random.default_rng(6).normal(size=(1200, 8))
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") % 50 == 0, factor=1.0, shard_vectors=300)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = {(q, rank, int(i)) for q in range(0, 1200, 50) for rank, i in enumerate(np.argsort(-(unit @ unit[q]))[1:6], 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()} == want


def test_recall_at_the_default_factor(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 64))
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = {(q, int(i)) for q in range(0, 3000, 50) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_no_markup_reaches_the_text():
    page = ("<p title=\"5\" tall\">First part.</p><p title='a > b'>x < 3 and <3 > 2<!-- <p>no --><SCRIPT>1 > 0</script >"
            "<p a=\"b>Open</p><svg><path></svg>after<b")
    assert [b.text for b in read_blocks(page)] == ["First part.", "x < 3 and <3 > 2", "Open", "after"]
    assert read_blocks("<p>a</p><style>p > b") == read_blocks("<p>a</p><!-- b > c") == read_blocks("<p>a</p>")


@pytest.mark.parametrize("piece", ["<b ", "<b", "<a =\">\" ", "<!--", "<a ='", "<div>", "</p>", "<script></script ", "<div>x"])
def test_broken_pages_take_linear_time(piece):
    begin = time.process_time()
    read_blocks("<p>x</p>" + piece * (500_000 // len(piece)) + ">")
    assert time.process_time() - begin < 5


def test_article_without_its_surroundings():
    page = ("<title>T</title><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>Head</h1><p>First &amp; best <b>part"
            "<br>of it.<p>Second one.</article><div class='comments'><p>Nice.</p></div><footer>Copyright</footer>")
    assert article_texts([page, "", "<script>x()</script>"], train_labeller()) == ["Head\nFirst & best part of it.\nSecond one.", "", ""]


def test_article_after_a_self_closed_icon():
    page = ("<article><h1>Head</h1><svg class='icon' title='a > b'/><p>First <SVG/>part of it.<p>Second <svg><path d='x'/>"
            "hidden</svg>one.</article>")
    assert [b.text for b in read_blocks(page)] == ["Head", "First part of it.", "Second one."]


def test_scores_count_every_token(docs):
    rows = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 7 != 2).collect()}
    tokens = [(i, [*WORDS.findall((t or "").lower()), ""]) for i, t, _ in _invented_rows()]
    learnt = [w for i, words in tokens if i % 7 != 2 for w in words]
    counts = {w: learnt.count(w) for w in set(learnt)} if len(learnt) < 5000 else dict(zip(*np.unique(learnt, return_counts=True)))
    for i, words in tokens:
        base = sum(np.log10((counts.get(w, 0) + 1) / (len(learnt) + len(counts) + 1)) for w in words)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(words), sum(w in counts for w in words))
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["score"] < 0


def test_model_knows_texts_that_occur_twice(spark):
    """Invented texts of random words: copies are predicted from one another, others aren't from themselves."""
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(150)) for _ in range(30)]
    rows = [*enumerate(texts), (30, texts[0]), (31, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_texts(docs, F.lit(True)).collect()}
    assert scores[0] == scores[30] > max(scores[i] for i in range(1, 30)) / 2
    untrained = score_texts(docs, F.lit(False)).collect()
    assert len(untrained) == 32 and all(r["score"] < 0 and r["n_known"] == 0 for r in untrained)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
