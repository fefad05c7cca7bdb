"""Vector functions on arrays."""

from pyspark.sql import functions as F

from drivepulse.functions import vectors as V


def test_vector_arithmetic(spark):
    rows = spark.createDataFrame([([1.0, 2.0, 2.0], [0.0, 0.0, 4.0]), ([], [])], "a array<double>, b array<double>")
    a, b = F.col("a"), F.col("b")
    got = rows.select(V.vector_add(a, b), V.vector_scale(a, F.lit(2)), V.squared_distance(a, b), V.euclidean_distance(a, b)).collect()
    assert tuple(got[0]) == ([1.0, 2.0, 6.0], [0.5, 1.0, 1.0], 9.0, 3.0)
    assert tuple(got[1]) == ([], [], 0.0, 0.0)
