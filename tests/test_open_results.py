"""Jobs whose exact rows are left open (sampling, fitted centres, top rows
among ties, approximate counts): each is checked by the laws it promises,
against brute-force numpy or DuckDB results on the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from drivepulse.plans import text
from drivepulse.schema import FEATURES
from tests import oracles
from tests.frames import data_dir

SCALES = ["sf0.001", "odd"]


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def _weighted_kmeans_cost(x, w, k, rng):
    """One careful weighted k-means run: weighted k-means++ start, Lloyd to convergence."""
    keep = w > 0
    x, w = x[keep], w[keep]
    centers = [x[rng.choice(len(x), p=w / w.sum())]]
    for _ in range(1, k):
        d2 = np.min(((x[:, None, :] - np.array(centers)[None]) ** 2).sum(axis=2), axis=1)
        p = w * d2
        centers.append(x[rng.choice(len(x), p=p / p.sum())] if p.sum() > 0 else x[rng.integers(len(x))])
    c = np.array(centers)
    for _ in range(300):
        lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(axis=2), axis=1)
        new = np.array([(x[lab == j] * w[lab == j, None]).sum(0) / w[lab == j].sum() if w[lab == j].sum() > 0 else c[j]
                        for j in range(k)])
        if np.allclose(new, c, rtol=0, atol=1e-12):
            break
        c = new
    return float((w * np.min(((x[:, None, :] - c[None]) ** 2).sum(axis=2), axis=1)).sum())


def _cost(x, w, centers):
    return float((w * np.min(((x[:, None, :] - centers[None]) ** 2).sum(axis=2), axis=1)).sum())


@pytest.mark.parametrize("scale", SCALES)
def test_top_course_rows(spark, scale):
    folder = data_dir(scale)
    out = text.top_course_rows(spark, folder, n=3).orderBy("position").collect()
    con = duckdb.connect()
    expect = [r[0] for r in con.execute(
        f"SELECT credits FROM read_parquet('{folder}/course_credits.parquet') ORDER BY credits DESC NULLS LAST LIMIT 3"
    ).fetchall()]
    assert [r["position"] for r in out] == list(range(1, len(expect) + 1))
    assert [r["credits"] for r in out] == expect
    names = {(n, c) for n, c in con.execute(f"SELECT name, credits FROM read_parquet('{folder}/course_credits.parquet')").fetchall()}
    assert all((r["name"], r["credits"]) in names for r in out)


@pytest.mark.parametrize("scale", SCALES)
def test_limit_rows_is_a_sub_multiset(spark, scale):
    folder = data_dir(scale)
    table = _table(folder, "course_credits")
    rows = text.limit_rows(spark, folder, n=5).collect()
    assert len(rows) == min(5, len(table))
    pool = {}
    for n, c in zip(table["name"], table["credits"]):
        key = (n, None if c is None or c != c else int(c))
        pool[key] = pool.get(key, 0) + 1
    for r in rows:
        key = (r["name"], r["credits"])
        assert pool.get(key, 0) > 0
        pool[key] -= 1


def _assigned_readings(folder, extra=()):
    raw = _table(folder, "drive_readings")
    raw = raw[raw["date"].notna()]
    ranges = _table(folder, "feature_ranges").set_index("column")
    bounds = [(float(ranges.loc[f, "min"]), float(ranges.loc[f, "max"])) for f in FEATURES]
    cents = _table(folder, "initial_centroids").sort_values("cluster")
    vec = oracles.scale(raw[FEATURES].astype(float).fillna(0.0).to_numpy(), bounds)
    c = cents[FEATURES].to_numpy(dtype=float)
    d2 = ((vec[:, None, :] - c[None]) ** 2).sum(axis=2)
    raw = raw.assign(cluster=cents["cluster"].to_numpy()[np.argmin(d2, axis=1)])
    return raw, list(cents["cluster"])
