"""Hard negatives, collocations and licences against brute-force versions on small rows."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from drivepulse.llm import collocations, hard_negatives, license_scan

VECTORS = "vec_id bigint, label int, embedding array<float>, score string, anchor int"
DOCS = "doc_id bigint, text string, lang string, n bigint, phrase string, places int"


def made_up_vectors(seed=5, count=400, dims=6):
    rng = random.Random(seed)
    rows = [(i, rng.randrange(3), [rng.gauss(0, 0.4) for _ in range(dims)], "clash", 1) for i in range(count)]
    rows += [(count + i, i % 3, rows[0][2], "copy", 1) for i in range(60)]
    rows += [(1000, 1, [0.0] * dims, None, None), (1001, None, rows[1][2], None, None), (1002, 1, None, None, None),
             (1003, 1, [None] * dims, None, None), (1004, 1, [math.nan] * dims, None, None),
             (1005, 1, [math.inf] + [0.0] * (dims - 1), None, None), (None, 1, rows[1][2], None, None), (1006, 2, [0.5], None, None)]
    return rows


def slow_hard_negatives(rows, every):
    usable = {
        i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in usable.items() if i != anchor)
        for score, positive in [x for x in ranked if usable[x[1]][0] == label][:5]:
            hard = [(s, i) for s, i in ranked if usable[i][0] != label and 30 * -score <= 100 * -s <= 90 * -score]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i) in enumerate(hard[:10])]
    return sorted(out)


@pytest.mark.parametrize("block_values,pass_values", [(4_000_000, 4_000_000), (300, 60)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block_values, pass_values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(hard_negatives, "PASS_VALUES", pass_values)
    rows = [(i, label, v and [x if x is None else float(f"{x:.3f}") for x in v], *rest) for i, label, v, *rest in made_up_vectors()]
    table = spark.createDataFrame(rows, VECTORS.replace("float", "double")).repartition(3)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == slow_hard_negatives(rows, 20)


def test_sorted_access_stops_before_the_end():
    """One long component decides the order, so that a few reads are enough."""
    import numpy as np

    vectors = np.ones((5000, 2), np.int64)
    vectors[:, 0] = np.arange(5000) * 100
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000, np.int64), vectors)
    met = 0
    whole = hard_negatives.Anchor(0, -1, 0, np.array([3, 0]), [(None, None, -(10**9), 10**9)])
    reads = lists.reads

    def counted(vector):
        nonlocal met
        for rows, bound in reads(vector):
            met += len(rows)
            yield rows, bound

    lists.reads = counted
    (_, ids, _), = lists.search(whole, True, 5)
    assert ids.tolist() == [4999, 4998, 4997, 4996, 4995]
    assert met < 100


def test_hard_negatives_of_empty_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 20 == 0).count() == 0
    alone = spark.createDataFrame([(20, 1, [0.5], None, None), (20, 1, [0.5], None, None)], VECTORS)
    assert hard_negatives.mine_hard_negatives(alone, F.col("vec_id") % 20 == 0).count() == 0


def made_up_docs(spark, seed=2):
    """Few words, so that phrases repeat; pieces, tabs, copies, a very long text and odd rows."""
    rng = random.Random(seed)
    words = ["New", "york", "the", "TAXI", "a.b", "Ünder", "über", "x\x1cy", "of", "state", "z z"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "?! "]

    def text(n):
        return "".join(rng.choice(words) + rng.choice(marks) for _ in range(n))

    rows = [(i, text(rng.choice([1, 5, 60])), rng.choice(["en", "de", None, ""]), 1, "x", 1) for i in range(150)]
    rows += [(200, None, "en", 1, "x", 1), (201, "", None, 1, "x", 1), (None, " . ", "fr", 1, "x", 1)]
    rows += [(202, text(20_000), "en", None, None, None)] + [rows[0]] * 12
    return spark.createDataFrame(rows, DOCS).repartition(4), rows


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def slow_collocations(rows, least, most):
    found = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text)):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                found["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p for long, n in phrases.items() if len(long) == 3 for p in (long[:2], long[1:]) if 100 * n >= 50 * counts[p]}
        rows = []
        for p, a in phrases.items():
            cuts = [(counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        ranked = sorted(r for r in rows if tuple(r[2].decode().split(" ")) not in inner)
        total = sum(n for p, n in counts.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, x, y, total, -s) for i, (s, a, p, x, y) in enumerate(ranked[:most])]
    return sorted(out)


@pytest.mark.parametrize("shard_words,most", [(4_000_000, 2000), (50, 7)])
def test_collocations_equal_brute_force(spark, monkeypatch, shard_words, most):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(collocations, "PART_WORDS", shard_words)
    docs, rows = made_up_docs(spark)
    got = collocations.mine_collocations(docs, least_count=10, most=most)
    assert sorted(map(tuple, got.collect())) == slow_collocations(rows, 10, most)


def test_a_full_filter_lets_more_through_and_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_MOST_FILTER_BITS", 6)
    docs, rows = made_up_docs(spark)
    got = collocations.mine_collocations(docs, least_count=10, most=2000)
    assert sorted(map(tuple, got.collect())) == slow_collocations(rows, 10, 2000)


def test_collocations_of_an_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_score_is_exact_beyond_64_bits(spark):
    a, left, right = 10**12 + 7, 3 * 10**12 + 1, 10**12 + 9
    counts = spark.createDataFrame([("en", "p q", a), ("en", "p", left), ("en", "q", right)], "lang string, phrase string, n bigint")
    row = collocations._cut_scores(counts, counts.where("phrase = 'p q'")).first()
    assert row["cut"]["score"] == 10**6 * a * a // (left * right)


MIT = license_scan.NOTICES[0][1]


@pytest.mark.parametrize("text,labels", [
    (None, []), ("", []), ("the mit licence", []), ("Under the MIT-License!", [("mit", True, 0)]),
    ("x CC BY-NC-SA, cc-by-nc", [("cc-by-nc", True, 1), ("cc-by-nc", True, 5)]),
    ("ünder the mit license", []), ("under the mit licenseunder the mit license", []),
    ("// " + MIT.upper(), [("mit", False, 0)]),
    (MIT.replace("rights to use,", "rights\n# to freely use,"), [("mit", False, 0)]),
    (MIT.replace("without restriction", "with restrictions"), []),
    (" ".join(MIT.split()[:20]), []),
    (license_scan.NOTICES[3][1], [("apache-2", False, 0), ("apache-2", True, 3)]),
])
def test_licences_of_one_text(spark, text, labels):
    index = license_scan.RareWordIndex(license_scan.templates(), {b"the": 9, b"license": 4})
    found = [f[:3] for f in index.find(license_scan.words_of((text or "").encode()))]
    assert found == labels


def test_phrases_are_found_in_all_places(spark):
    rng = random.Random(1)
    words = "under the mit license apache version 2 cc by nc é".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 400]))) for _ in range(60)] + [None]
    texts += ["cc by nc " * 20_000, "under the mit license, " * 3]
    docs = spark.createDataFrame([(i, t, "en", 1, "x", 1) for i, t in enumerate(texts)] + [(None, "cc by nc", "en", 1, "x", 1)] * 2, DOCS)
    got = license_scan.find_licenses(docs).collect()
    assert sum(r["doc_id"] is None and len(r["places"]) == 1 for r in got) == 2
    for r in got:
        if r["doc_id"] is not None:
            held = lowered(texts[r["doc_id"]]).replace(",", " ").split()
            places = [
                (i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(held))
                if held[i : i + len(phrase.split())] == phrase.split()
            ]
            assert r["n_words"] == len(held)
            assert sorted((p["word"], p["label"]) for p in r["places"] if p["is_phrase"]) == sorted(places)
    assert license_scan.find_licenses(spark.createDataFrame([], DOCS)).count() == 0
