"""Vector arithmetic on ``array<double>`` columns, by Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def assemble(columns: Sequence[str | Column]) -> Column:
    """Scalar columns as one ``array<double>``."""
    return F.array(*[(F.col(c) if isinstance(c, str) else c).cast("double") for c in columns])


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared element differences of two equally long arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, z: acc + z,
    )


def euclidean_distance(a: Column, b: Column) -> Column:
    return F.sqrt(squared_distance(a, b))


def vector_add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def vector_scale(a: Column, divisor: Column) -> Column:
    return F.transform(a, lambda x: x / divisor)
