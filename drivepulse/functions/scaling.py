"""Feature scaling expressions.

* ``range_scaled``: ``(x - lower) / (upper - lower)`` with fixed bounds from
  the feature-range table (null readings count as 0, no clipping).  This is
  the scale the given centroids live in.
* ``minmax_scaled``: ``(x - min) / (max - min)`` with observed bounds.
* ``minmax_to_range_scaled``: observed min/max scaling stretched into the
  range table's bounds: ``lower + (upper - lower) * (x - min) / (max - min)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivepulse.schema import FEATURES


def filled(col: str | Column) -> Column:
    """A reading as double, with a missing value read as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("double"), F.lit(0.0))


def collect_ranges(ranges: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Bounds per feature from a ``(column, min, max)`` table.

    Only the rows of the requested features are fetched (a bounded, small
    result).  A feature without a row, or with more than one, is an error.
    """
    rows = ranges.filter(F.col("column").isin(list(features))).select("column", "min", "max").collect()
    bounds: dict[str, tuple[float, float]] = {}
    for r in rows:
        if r["column"] in bounds:
            raise ValueError(f"feature range given twice: {r['column']}")
        bounds[r["column"]] = (float(r["min"]), float(r["max"]))
    missing = [f for f in features if f not in bounds]
    if missing:
        raise ValueError(f"no feature range for: {', '.join(missing)}")
    return bounds


def range_scaled(col: str | Column, lower: float, upper: float) -> Column:
    return (filled(col) - F.lit(lower)) / F.lit(upper - lower)


def range_scaled_columns(bounds: Mapping[str, tuple[float, float]], features: Sequence[str] = FEATURES) -> list[Column]:
    return [range_scaled(f, *bounds[f]) for f in features]


def range_scaled_elements(readings: Column, bounds: Mapping[str, tuple[float, float]],
                          features: Sequence[str] = FEATURES) -> list[Column]:
    """Scaled elements of a positional ``readings`` array (element i = feature i)."""
    return [
        (readings.getItem(i).cast("double") - F.lit(bounds[f][0])) / F.lit(bounds[f][1] - bounds[f][0])
        for i, f in enumerate(features)
    ]


def minmax_scaled(col: str | Column, lo: float, hi: float) -> Column:
    """``(x - lo) / (hi - lo)``, 0 when the range is empty."""
    if hi == lo:
        return F.lit(0.0)
    return (filled(col) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def minmax_to_range_scaled(col: str | Column, lo: float, hi: float, lower: float, upper: float) -> Column:
    """``lower + (upper - lower) * (x - lo) / (hi - lo)``, ``lower`` when hi == lo."""
    if hi == lo:
        return F.lit(float(lower))
    return F.lit(lower) + F.lit(upper - lower) * (filled(col) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
