"""SimHash groups, decontamination and fingerprints against brute-force versions on small rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from drivepulse.llm import decontamination, simhash, sketch

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, bits string, item_id int"


def made_up_docs(spark, count=120, seed=3):
    """Random word sequences with exact copies, edited copies and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["É", "ß.", "X,Y"]
    texts = [None, "", "   ", "One", "one", "a b", "same same same same same same"]
    while len(texts) < count:
        if rng.random() < 0.4 and len(texts) > 10:
            copy = (rng.choice(texts) or "x").split()
            if copy and rng.random() < 0.8:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choice(words) for _ in range(rng.choice([3, 5, 40, 300]))))
    texts.append(" ".join(rng.choice(words) for _ in range(30_000)))
    rows = [(i * 3, t, "en", "s", 1, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), {r[0]: r[1] or "" for r in rows}


def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(prints, max_bits):
    names = dict.fromkeys(prints)
    for start in sorted(prints):
        if names[start] is None:
            stack = [start]
            while stack:
                at = stack.pop()
                if names[at] is None:
                    names[at] = start
                    stack += [o for o in prints if names[o] is None and (prints[at] ^ prints[o]).bit_count() <= max_bits]
    return names


@pytest.mark.parametrize("block", [simhash.BLOCK, 4])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    docs, texts = made_up_docs(spark)
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    names = slow_components(prints, 4)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.group_near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", names[i]) for i in texts}
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(names.values()))


@pytest.mark.parametrize("count", [100, 10**6, 10**10])
def test_every_close_pair_shares_a_key_under_any_plan(count):
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    plan = simhash.plan_search(prints, count)
    for _ in range(2000):
        flips = rng.choice(64, 4, replace=False)
        assert any(np.isin(flips, group).sum() <= threshold for group, threshold in plan)


def test_links_equal_brute_force_for_close_fingerprints(spark):
    rng = random.Random(2)
    prints = set()
    for _ in range(60):
        center = rng.getrandbits(64)
        prints |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(20)}
    nodes = {p: p for p in prints}
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "bits bigint")
    links = simhash.connected_components(simhash.near_links(table)).collect()
    root = {r["a"] % 2**64: r["b"] % 2**64 for r in links}
    groups = {}
    for p in prints:
        groups.setdefault(root.get(p, p), set()).add(p)
    expected = {}
    for p, name in slow_components(nodes, 4).items():
        expected.setdefault(name, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_empty_documents_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id bigint, text string")
    assert simhash.group_near_duplicates(empty).count() == 0
    assert decontamination.find_items(empty, items).count() == 0
    assert sketch.edit_likeness(empty).count() == 0


def word_shingles(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_items_found_equal_exact_containment(spark):
    docs, texts = made_up_docs(spark)
    rng = random.Random(9)
    items = [(0, None), (1, ""), (2, "one"), (3, "one two three four five six seven never seen")]
    for i in range(4, 60):
        words = rng.choice([t for t in texts.values() if len(t.split()) > 30]).split()
        at = rng.randrange(len(words) - 14)
        part = words[at : at + rng.randrange(12, 200)]
        if i % 3 == 0:
            part[len(part) // 2] = "changed"
        items.append((i, " ".join(part).upper() if i % 2 else ", ".join(part)))
    items.append((59, items[-1][1]))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    got = sorted((r["doc_id"], r["item_id"], round(r["containment"], 9)) for r in decontamination.find_items(docs, table).collect())
    sets = {i: word_shingles(t) for i, t in texts.items()}
    expected = []
    for item, text in items:
        wanted = word_shingles(text or "")
        if 0 < len((text or "").split()) < 5:
            expected += [(d, item, 1.0) for d, t in texts.items() if f" {text.lower()} " in f" {' '.join(t.lower().split())} "]
        else:
            expected += [(d, item, round(len(wanted & s) / len(wanted), 9)) for d, s in sets.items() if wanted and len(wanted & s) >= 0.8 * len(wanted)]
    assert got == sorted(expected) and len(got) > 50
    clean = decontamination.without_items(docs, table)
    assert clean.columns == docs.columns
    # Items of fewer than five words are reported, but too common to remove a document.
    long = {item for item, text in items if len((text or "").split()) >= 5}
    assert {r["doc_id"] for r in clean.collect()} == set(texts) - {d for d, item, _ in expected if item in long}


@pytest.mark.parametrize("starts", [None, [3, 5]])
@pytest.mark.parametrize("ids", [[3, 4, 5, 9], []])
def test_rows_without_id_are_compared_first(spark, monkeypatch, ids, starts):
    texts = [None, "a b c d e f", "b c d e f g h", *(f"text number {i} of these" for i in ids)]
    rows = list(zip([None] * 3 + ids, texts))
    if starts and ids:
        monkeypatch.setattr(sketch, "bucket_starts", lambda df, key: starts)
    got = sketch.edit_likeness(spark.createDataFrame(rows[::-1], "doc_id bigint, text string")).collect()
    edited = [sketch.splice(t or "", texts[(i + 1) % len(texts)] or "") for i, t in enumerate(texts)]
    expected = [(i, hashlib.sha256(e.encode()).hexdigest()) for (i, _), e in zip(rows, edited)]
    assert sorted(((r["doc_id"], r["edited_sha256"]) for r in got), key=repr) == sorted(expected, key=repr)


def test_rows_without_id_are_cleaned_like_others(spark):
    rows = [(1, "one text here"), (None, "one text here"), (None, "other words alone"), (None, "other words alone"), (None, "leaked item with five words"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = simhash.first_of_each_group(docs, max_bits=2)
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], rows[2], rows[4], rows[5]], key=repr)
    items = spark.createDataFrame([(1, "leaked item with five words")], "item_id bigint, text string")
    assert sorted(map(tuple, decontamination.without_items(docs, items).collect()), key=repr) == sorted(rows[:4] + rows[5:], key=repr)


def test_short_items_are_always_found():
    rng = random.Random(4)
    words = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    items = [(i, " ".join(words[i : i + 1 + i % 7])) for i in range(0, 2990)]
    found = decontamination.ItemIndex(items).matches(" ".join(words), 0.8)
    assert sorted(i for i, *_ in found) == [i for i, _ in items]


def test_fingerprints_estimate_set_measures():
    a = " ".join(f"a{i}" for i in range(3000))
    b = " ".join(f"a{i}" for i in range(1000, 5000))
    x, y = sketch.sketch(a, 1024), sketch.sketch(b, 1024)
    assert sketch.distinct_shingles(x, 1024) == pytest.approx(2996, rel=0.12)
    assert sketch.resemblance(x, y, 1024) == pytest.approx(0.4, abs=0.06)
    assert sketch.containment(x, y, 1024) == pytest.approx(2 / 3, abs=0.1)
    assert (sketch.merge([x, y], 1024) == np.unique(np.concatenate([x, y]))[:1024]).all()
    assert (sketch.from_string(sketch.to_string(x)) == x).all()
    assert sketch.resemblance(sketch.sketch(""), sketch.sketch("...")) == 1.0


def test_each_document_is_compared_with_its_edit_and_the_next_one(spark, monkeypatch):
    docs, texts = made_up_docs(spark)
    monkeypatch.setattr(sketch, "bucket_starts", lambda df, key: [0, 30, 33, 201])
    rows = {r["doc_id"]: r for r in sketch.edit_likeness(docs).collect()}
    order = sorted(texts)
    assert sorted(rows) == order
    for at, doc_id in enumerate(order):
        text, following = texts[doc_id], texts[order[(at + 1) % len(order)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = rows[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for value, other in ((row["near_edited"], edited), (row["near_next"], following)):
            own, others = word_shingles(text), word_shingles(other)
            true = len(own & others) / len(own | others) if own | others else 1.0
            assert value == pytest.approx(true, abs=0.2)
