"""Shared-line removal against a plain Python version."""

import random
from collections import defaultdict

import pytest

from drivepulse.llm import line_dedup


@pytest.mark.parametrize("min_sites", [2, 3, 20])
def test_removal_equals_brute_force(spark, min_sites):
    rng = random.Random(min_sites)
    common = [f"shared line {i}" for i in range(40)]
    rows = [(1, None, "a", 5, "x"), (2, "", None, 5, "x"), (3, "\n \n", "a", 5, "x"), (None, common[0], "zz", 5, "x")]
    for i in range(10, 400):
        lines = [rng.choice(common) + " " * rng.randrange(2) if rng.random() < 0.5 else f"own {rng.random()}" for _ in range(rng.randrange(1, 9))]
        rows.append((i, "\n".join(lines), f"site{rng.randrange(1 + i // 12)}", 5, "x"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint, line string")
    sites, keeper = defaultdict(set), {}
    for doc_id, text, source, *_ in rows:
        for line in (text or "").split("\n"):
            sites[line.strip()].add(source or "")
            keeper[line.strip()] = min(keeper.get(line.strip(), 10**9), 10**9 if doc_id is None else doc_id)
    expected = []
    for doc_id, text, source, n, other in rows:
        if text is not None and doc_id is not None:
            old, text = text, "\n".join(x for x in text.split("\n") if not x.strip() or len(sites[x.strip()]) < min_sites or keeper[x.strip()] == doc_id)
            n = n if old == text else len(text)
        expected.append((doc_id, text, source, n, other))
    got = line_dedup.remove_shared_lines(docs, min_sites)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert line_dedup.remove_shared_lines(docs.limit(0)).count() == 0


def test_any_outer_white_space_is_ignored(spark):
    assert set(line_dedup._WHITE_SPACE) == {c for c in map(chr, range(0x110000)) if c.isspace()}
    rows = [(1, "a", "shared\r\n\r\none\r"), (2, "b", "\tshared\n\r\ntwo"), (3, "c", "\u3000shared \n\r\nthree")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_shared_lines(docs, 3).collect()}
    assert got == {1: "shared\r\n\r\none\r", 2: "\r\ntwo", 3: "\r\nthree"}
