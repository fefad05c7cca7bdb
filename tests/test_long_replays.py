"""Clustering over many days or day ends: as many Spark jobs as over few, and the same centres however the steps are shared out."""

from __future__ import annotations

import numpy as np
import pytest

from drivepulse import schema as S
from drivepulse.operators import clustering as CL

STEPS = 150
CENTERS = [(0, [0.0] * 34), (1, [1.0] * 34)]


def jobs_of(spark, name, run):
    """What ``run`` returns, and how many Spark jobs it took."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        return run(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture(scope="module")
def many_days(spark, tmp_path_factory):
    """Two drives a day, one with small values and one with large ones; made up for the test."""
    folder = str(tmp_path_factory.mktemp("many-days"))
    rows = spark.range(2 * STEPS).selectExpr(
        "timestamp_seconds(1672531200 + 86400 * (id div 2)) as date", "concat('D', id % 2) as serial_number", "'m' as model",
        "0 as failure", "7 as vault_id", *[f"id % 2 * 900 + (id div 2) % 90 as {f}" for f in S.FEATURES], "id div 2 as ingest_batch")
    rows.write.parquet(f"{folder}/drive_readings.parquet")
    spark.createDataFrame([(f, 0.0, 1000.0) for f in S.FEATURES], S.RANGES_SCHEMA).write.parquet(f"{folder}/feature_ranges.parquet")
    spark.createDataFrame([(c, *v, None) for c, v in CENTERS], S.CENTROIDS_SCHEMA).write.parquet(f"{folder}/initial_centroids.parquet")
    return folder


def test_nearest_centre_is_that_of_the_plain_sum():
    values = np.random.default_rng(1)
    centers = np.vstack([values.random((20, 5)), np.full((2, 5), 0.5)])
    x = np.vstack([values.random((500, 5)), np.full((1, 5), 0.5), 1e9 * values.random((50, 5)), [[np.nan, 0, 0, 0, 0]]])
    plain = sum((x[:, [i]] - centers[:, i]) ** 2 for i in range(5))
    best, dist = CL.nearest_kernel()(x, centers)
    assert (best == plain.argmin(axis=1)).all()
    np.testing.assert_array_equal(dist, plain[np.arange(len(x)), best])
