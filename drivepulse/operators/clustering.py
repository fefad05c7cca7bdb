"""Nearest-centroid assignment, centroid means and Lloyd rounds.

Assignment runs in an Arrow-batched pandas UDF: each batch of readings
becomes a ``rows x features`` matrix; a matrix product finds the nearest
centre, and squared distances are accumulated feature by feature.  Measured against
the JVM-only forms (unrolled literal arithmetic exceeds the 64 KB method
limit and falls back to interpretation; higher-order array functions run
interpreted), the UDF is an order of magnitude faster, and it adds the
squared differences in feature order, so distances equal the plain SQL
sum exactly.

The centres travel inside the UDF closure, so their size is checked:
``k * features`` values must stay below ``MAX_CENTER_VALUES``.  Per-cluster
sums are aggregated by Spark (map-side combined, one row per cluster) and
only those ``k`` rows reach the driver between rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivepulse.functions import scaling
from drivepulse.functions.vectors import assemble
from drivepulse.schema import FEATURES

MAX_CENTER_VALUES = 4_000_000
# Rows per numpy block, so that a block's distance matrix stays small.
_BLOCK_CELLS = 2_000_000

Centers = list[tuple[int, list[float]]]


def value_names(n: int = len(FEATURES)) -> list[str]:
    return [f"_v{i}" for i in range(n)]


def centroid_table(centroids: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``(cluster, centroid array<double>)`` from a wide centroid table; extra columns dropped."""
    return centroids.select(F.col("cluster").cast("int").alias("cluster"), assemble(features).alias("centroid"))


def collect_centers(centers: DataFrame, id_col: str = "cluster", vec_col: str = "centroid",
                    dims: int = len(FEATURES)) -> Centers:
    """The centre set on the driver, sorted by id, after a size check."""
    limit = max(1, MAX_CENTER_VALUES // max(1, dims))
    rows = centers.select(id_col, vec_col).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} centres: too many to assign in one pass")
    out = sorted((int(r[0]), [float(x) for x in r[1]]) for r in rows)
    if len({c for c, _ in out}) != len(out):
        raise ValueError("centre ids are not unique")
    for cid, vec in out:
        if len(vec) != dims:
            raise ValueError(f"centre {cid} has {len(vec)} values, expected {dims}")
    return out


def with_scaled_values(df: DataFrame, bounds, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``_v0.._vN``: the readings mapped by the feature-range table."""
    cols = scaling.range_scaled_columns(bounds, features)
    return df.select("*", *[c.alias(n) for c, n in zip(cols, value_names(len(features)))])


def _distance_kernels(block_cells: int):
    """numpy helpers for the UDFs, built inside a closure so that they travel
    with the UDF by value (executors need only numpy and pandas)."""

    def squared_distances(x, centers):
        # rows x k squared distances, summed in feature order
        acc = np.zeros((x.shape[0], centers.shape[0]))
        for i in range(x.shape[1]):
            diff = x[:, i : i + 1] - centers[None, :, i]
            acc += diff * diff
        return acc

    def blocks(n_rows, k):
        step = max(1, block_cells // max(1, k))
        for start in range(0, n_rows, step):
            yield start, min(n_rows, start + step)

    return squared_distances, blocks


def nearest_kernel(block_cells: int = _BLOCK_CELLS):
    """A numpy function ``(rows, centres) -> (index of the nearest centre, squared distance)``.

    One matrix product finds the nearest centre of most rows.  Rows for which another
    centre lies within its rounding error, or that hold a missing value, are decided by
    ``squared_distances``, so that the outcome is always that of the sum in feature order.
    """
    squared_distances, blocks = _distance_kernels(block_cells)

    def nearest_of(x, centers):
        best, dist = np.empty(len(x), dtype=np.int64), np.empty(len(x))
        squares = (centers * centers).sum(axis=1)
        for a, b in blocks(len(x), len(centers)):
            part = x[a:b]
            # |x - c|^2 without |x|^2, which is the same for all centres
            rough = squares - 2.0 * (part @ centers.T)
            j = rough.argmin(axis=1)
            error = 1e-13 * ((part * part).sum(axis=1) + squares.max())
            close = rough <= (rough[np.arange(b - a), j] + error)[:, None]
            unsure = np.flatnonzero(close.sum(axis=1) != 1)
            if len(unsure):
                j[unsure] = squared_distances(part[unsure], centers).argmin(axis=1)  # first minimum: the lowest id
            diff = part - centers[j]
            best[a:b], dist[a:b] = j, np.cumsum(diff * diff, axis=1)[:, -1]
        return best, dist

    return nearest_of


def sums_kernel():
    """A numpy function that adds rows to the count and sums of their centres; missing values add nothing."""

    def add_up(n, sums, x, nearest):
        k, dims = sums.shape
        n += np.bincount(nearest, minlength=k)
        cells = (nearest[:, None] * dims + np.arange(dims)).ravel()
        sums += np.bincount(cells, np.nan_to_num(x, nan=0.0).ravel(), k * dims).reshape(k, dims)

    return add_up


def _nearest_udf(centers: Centers):
    ids = np.array([c for c, _ in centers], dtype=np.int32)
    mat = np.array([v for _, v in centers], dtype=np.float64)
    nearest_of = nearest_kernel()

    @F.pandas_udf("struct<cluster:int,d2:double>")
    def nearest(*cols: pd.Series) -> pd.DataFrame:
        x = np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])
        best, dist = nearest_of(x, mat)
        return pd.DataFrame({"cluster": ids[best], "d2": dist})

    return nearest


def _all_distances_udf(centers: Centers):
    mat = np.array([v for _, v in centers], dtype=np.float64)
    squared_distances, blocks = _distance_kernels(_BLOCK_CELLS)

    @F.pandas_udf("array<double>")
    def distances(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])
        parts = [squared_distances(x[a:b], mat) for a, b in blocks(x.shape[0], len(mat))]
        d2 = np.vstack(parts) if parts else np.zeros((0, len(mat)))
        return pd.Series(list(d2))

    return distances


def nearest(values: Sequence[Column | str], centers: Centers) -> Column:
    """``struct(cluster, d2)`` of the nearest centre; ties to the lowest id."""
    cols = [F.col(v) if isinstance(v, str) else v for v in values]
    return _nearest_udf(centers)(*cols)


def all_squared_distances(values: Sequence[Column | str], centers: Centers) -> Column:
    """Array of squared distances to every centre, in ascending id order."""
    cols = [F.col(v) if isinstance(v, str) else v for v in values]
    return _all_distances_udf(centers)(*cols)


def assign(df: DataFrame, centers: Centers, values: Sequence[str] | None = None) -> DataFrame:
    """Add ``cluster`` and ``d2`` (squared distance) to rows holding value columns."""
    names = list(values) if values is not None else value_names()
    return (
        df.withColumn("_near", nearest(names, centers))
        .withColumn("cluster", F.col("_near.cluster"))
        .withColumn("d2", F.col("_near.d2"))
        .drop("_near")
    )


def cluster_sums(assigned: DataFrame, values: Sequence[str] | None = None,
                 weight: str | None = None) -> dict[int, tuple[float, list[float]]]:
    """Per cluster: (count or total weight, per-feature sums), at most k rows collected."""
    names = list(values) if values is not None else value_names()
    if weight is None:
        aggs = [F.count(F.lit(1)).cast("double").alias("_n")] + [F.sum(n).alias(n) for n in names]
    else:
        w = F.col(weight)
        aggs = [F.sum(w).alias("_n")] + [F.sum(F.col(n) * w).alias(n) for n in names]
    rows = assigned.groupBy("cluster").agg(*aggs).collect()
    return {int(r["cluster"]): (float(r["_n"]), [float(r[n]) for n in names]) for r in rows}


def _matrix_of(names: Sequence[str]):
    """A function from a pandas frame to its ``rows x values`` matrix; a missing value is NaN."""

    def matrix(pdf):
        return np.column_stack([pdf[c].to_numpy(dtype=np.float64, na_value=np.nan) for c in names])

    return matrix


def assign_and_sum(points: DataFrame, centers: Centers, values: Sequence[str] | None = None) -> dict[int, tuple[float, list[float]]]:
    """Per cluster (count, per-feature sums) of the points' nearest centres, in one pass.

    Each task assigns its rows and keeps one running (count, sums) per
    cluster, so a task emits at most ``k`` rows, which Spark adds up.  Null
    values add nothing to a sum, as in a Spark ``sum``; assignment and tie
    rule equal ``nearest``.
    """
    names = list(values) if values is not None else value_names()
    matrix = _matrix_of(names)
    return _sums_by_centre(points.select(*names), centers, lambda pdf: [matrix(pdf)])


def packed(points: DataFrame, values: Sequence[str] | None = None) -> DataFrame:
    """The points as compressed blocks of many rows, for several passes of ``assign_and_sum_packed``.

    Handing a point to Python value by value takes longer than finding its nearest centre.
    """
    names = list(values) if values is not None else value_names()
    matrix = _matrix_of(names)

    def pack(batches):
        for pdf in batches:
            # Value after value, as those of one feature compress well together.
            block = pa.compress(matrix(pdf).tobytes(order="F"), codec="zstd", asbytes=True)
            yield pd.DataFrame({"n": [len(pdf)], "block": [block]})

    return points.select(*names).mapInPandas(pack, "n int, block binary")


def assign_and_sum_packed(blocks: DataFrame, centers: Centers) -> dict[int, tuple[float, list[float]]]:
    """``assign_and_sum`` for ``packed`` points."""
    dims = len(centers[0][1])

    def unpack(pdf):
        for n, block in zip(pdf["n"].tolist(), pdf["block"]):
            yield np.frombuffer(pa.decompress(block, n * dims * 8, codec="zstd")).reshape(dims, n).T

    return _sums_by_centre(blocks, centers, unpack)


def _sums_by_centre(rows: DataFrame, centers: Centers, matrices) -> dict[int, tuple[float, list[float]]]:
    """``matrices`` turns a pandas frame of ``rows`` into matrices of points."""
    ids = np.array([c for c, _ in centers], dtype=np.int32)
    mat = np.array([v for _, v in centers], dtype=np.float64)
    nearest_of, add_up = nearest_kernel(), sums_kernel()

    def partial(batches):
        n = np.zeros(len(ids))
        sums = np.zeros_like(mat)
        for pdf in batches:
            for x in matrices(pdf):
                add_up(n, sums, x, nearest_of(x, mat)[0])
        used = n > 0
        yield pd.DataFrame({"cluster": ids[used], "n": n[used], "sums": list(sums[used])})

    parts = rows.mapInPandas(partial, "cluster int, n double, sums array<double>")
    # One expression for all features: this runs once a step, and 34 columns take longer to plan than to add up.
    total = F.expr(f"array({', '.join(f'sum(sums[{i}])' for i in range(mat.shape[1]))})")
    return {r["cluster"]: (r["n"], r["sums"]) for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("sums")).collect()}


def mean_update(centers: Centers, sums: dict[int, tuple[float, list[float]]]) -> tuple[Centers, dict[int, int]]:
    """New centres: the mean of the assigned vectors, or the old centre when none."""
    new: Centers = []
    sizes: dict[int, int] = {}
    for cid, vec in centers:
        n, s = sums.get(cid, (0.0, None))
        sizes[cid] = int(n)
        new.append((cid, [x / n for x in s] if n > 0 else list(vec)))
    return new, sizes


def centers_frame(spark, centers: Centers, extra: dict[str, dict[int, object]] | None = None,
                  extra_types: dict[str, str] | None = None) -> DataFrame:
    """A small DataFrame of a centre set (k rows), with optional per-centre columns."""
    extra = extra or {}
    extra_types = extra_types or {}
    names = list(extra)
    schema = "cluster int, " + ", ".join(f"{n} {extra_types.get(n, 'bigint')}" for n in names)
    schema = schema + (", " if names else "") + "centroid array<double>"
    rows = [(cid, *[extra[n][cid] for n in names], vec) for cid, vec in centers]
    # k rows: one partition, so that a saved centre set is one small file
    return spark.createDataFrame(rows, schema).coalesce(1)
