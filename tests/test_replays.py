"""Sequential clustering jobs (day-by-day replays, Lloyd rounds and the
streaming clustering of batch envelopes) against plain numpy replays.

Each test derives a short input from the odd table copy (a few days or a
few envelopes, nulls and repeats included) so that the replay is quick,
and checks every output row.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from drivepulse.schema import FEATURES
from drivepulse.sources import tables
from tests import oracles
from tests.frames import data_dir

DAYS = 5
ENVELOPES = 14


def _bounds(folder):
    ranges = pq.read_table(os.path.join(folder, "feature_ranges.parquet")).to_pandas().set_index("column")
    return [(float(ranges.loc[f, "min"]), float(ranges.loc[f, "max"])) for f in FEATURES]


def _centroids(folder):
    cents = pq.read_table(os.path.join(folder, "initial_centroids.parquet")).to_pandas().sort_values("cluster")
    return list(cents["cluster"].astype(int)), cents[FEATURES].to_numpy(dtype=float)


def _copy_small(spark, src, dst):
    for name in ("feature_ranges", "initial_centroids"):
        getattr(tables, name)(spark, src).write.parquet(os.path.join(dst, f"{name}.parquet"))


@pytest.fixture(scope="module")
def few_days(spark, tmp_path_factory):
    """The odd readings of their first few dates, plus every undated row."""
    src = data_dir("odd")
    dst = str(tmp_path_factory.mktemp("few-days"))
    raw = tables.drive_readings(spark, src)
    first = [r[0] for r in raw.filter(F.col("date").isNotNull()).select("date").distinct().orderBy("date").limit(DAYS).collect()]
    raw.filter(F.col("date").isNull() | F.col("date").isin(first)).write.parquet(os.path.join(dst, "drive_readings.parquet"))
    _copy_small(spark, src, dst)
    return dst


def _clean_vectors(folder):
    """Clean readings (dated, one per drive and date from the lowest ingest
    batch, ties by the other columns with nulls first) as scaled vectors."""
    raw = pq.read_table(os.path.join(folder, "drive_readings.parquet")).to_pandas()
    raw = raw[raw["date"].notna()].copy()
    order = ["ingest_batch", "model", "failure", "vault_id", *FEATURES]
    raw = raw.sort_values(order, na_position="first", kind="mergesort")
    clean = raw.drop_duplicates(["serial_number", "date"], keep="first")
    vec = oracles.scale(clean[FEATURES].astype(float).fillna(0.0).to_numpy(), _bounds(folder))
    day = pd.to_datetime(clean["date"], utc=True).dt.floor("D").dt.tz_localize(None).to_numpy()
    return clean, vec, day


def _replay(folder, alpha=None):
    _, vec, day = _clean_vectors(folder)
    ids, cur = _centroids(folder)
    weights = np.ones(len(ids))
    out = {}
    for d in sorted(set(day)):
        x = vec[day == d]
        lab = np.array([oracles.nearest(v, cur)[0] for v in x])
        new = cur.copy()
        for j in range(len(ids)):
            m = lab == j
            cnt = int(m.sum())
            if alpha is None:
                if cnt:
                    new[j] = x[m].mean(axis=0)
                out[(pd.Timestamp(d), ids[j])] = (cnt, None, new[j])
            else:
                denom = weights[j] * alpha + cnt
                if denom != 0:
                    mean = x[m].mean(axis=0) if cnt else np.zeros(x.shape[1])
                    new[j] = (cur[j] * weights[j] * alpha + mean * cnt) / denom
                weights[j] = denom
                out[(pd.Timestamp(d), ids[j])] = (cnt, denom, new[j])
        cur = new
    return out


def _check_days(df, expected, with_weight):
    rows = df.collect()
    assert len(rows) == len(expected)
    for r in rows:
        size, weight, centroid = expected[(pd.Timestamp(r["day"]), r["cluster"])]
        assert r["size"] == size
        if with_weight:
            assert r["weight"] == pytest.approx(weight, rel=1e-9)
        np.testing.assert_allclose(r["centroid"], centroid, rtol=1e-9, atol=1e-12)


# -- streaming clustering over envelopes ------------------------------------

@pytest.fixture(scope="module")
def few_envelopes(spark, tmp_path_factory):
    """The first envelopes of the odd batch table, as a tables folder."""
    src = data_dir("odd")
    dst = str(tmp_path_factory.mktemp("few-envelopes"))
    tables.drive_batches(spark, src).orderBy("seq_id").limit(ENVELOPES).coalesce(1).write.parquet(
        os.path.join(dst, "drive_batches.parquet")
    )
    _copy_small(spark, src, dst)
    return dst


def _expected_stream(folder):
    batches = pq.read_table(os.path.join(folder, "drive_batches.parquet")).to_pandas()
    ids, start = _centroids(folder)
    return oracles.day_end_clustering(batches, ids, start, _bounds(folder))


def test_packed_points_give_the_same_sums(spark):
    from drivepulse.operators import clustering as CL

    values = CL.value_names(3)
    points = spark.range(25_000).selectExpr("sin(id) as _v0", "if(id % 7 = 0, null, cos(id)) as _v1", "id % 5 / 5 as _v2").repartition(3)
    centers = [(2, [0.0, 0.5, 0.1]), (5, [0.5, 0.0, 0.9]), (9, [-0.5, 0.0, 0.4])]
    blocks = CL.packed(points, values)
    assert blocks.count() < 10
    plain, packed = CL.assign_and_sum(points, centers, values), CL.assign_and_sum_packed(blocks, centers)
    assert set(packed) == set(plain)
    for cluster, (n, sums) in plain.items():
        assert packed[cluster][0] == n
        np.testing.assert_allclose(packed[cluster][1], sums, rtol=1e-12, atol=1e-12)
