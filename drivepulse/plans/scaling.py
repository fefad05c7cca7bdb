"""Feature statistics and scaling jobs over clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivepulse.functions import scaling
from drivepulse.operators.clustering import centroid_table
from drivepulse.operators.readings import clean_readings
from drivepulse.plans.sqltext import CLEAN_READINGS_SQL, RANGES_PIVOT_SQL, SCALED_CLEAN_SQL
from drivepulse.schema import FEATURES
from drivepulse.sources import tables


def feature_bounds_frame(readings: DataFrame) -> DataFrame:
    """One row per feature: observed min and max (0 and 1 when never reported).

    A single aggregate computes all 68 bounds (partial aggregates per task,
    one tiny final row), which is then unfolded into 34 rows.
    """
    aggs = []
    for f in FEATURES:
        aggs += [F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max")]
    one = readings.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.coalesce(F.col(f"{f}__min"), F.lit(0)).cast("bigint").alias("min"),
                F.coalesce(F.col(f"{f}__max"), F.lit(1)).cast("bigint").alias("max"),
            )
            for f in FEATURES
        ]
    )
    return one.select(F.inline(rows))


def collect_observed_bounds(readings: DataFrame) -> dict[str, tuple[int, int]]:
    """The 34 observed (min, max) pairs on the driver (68 numbers)."""
    return {r["feature"]: (int(r["min"]), int(r["max"])) for r in feature_bounds_frame(readings).collect()}


def feature_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed min and max of each SMART value over all readings."""
    return feature_bounds_frame(tables.drive_readings(spark, tables_dir))


FEATURE_MIN_MAX_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, coalesce(min({f}), 0) AS min, coalesce(max({f}), 1) AS max FROM drive_readings"
    for f in FEATURES
)


def minmax_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings scaled to [0, 1] by each feature's observed min and max."""
    clean = clean_readings(tables.drive_readings(spark, tables_dir), ["serial_number", "date", *FEATURES])
    bounds = collect_observed_bounds(clean)
    cols = [scaling.minmax_scaled(f, *bounds[f]) for f in FEATURES]
    return clean.select("serial_number", "date", F.array(*cols).alias("features"))


def _observed_sql(expr_for) -> str:
    stats = ", ".join(
        f"coalesce(min({f}), 0) AS {f}_mn, coalesce(max({f}), 1) AS {f}_mx" for f in FEATURES
    )
    vec = ", ".join(expr_for(f) for f in FEATURES)
    return (
        f"WITH c AS ({CLEAN_READINGS_SQL}), m AS (SELECT {stats} FROM c), rg AS ({RANGES_PIVOT_SQL}) "
        f"SELECT c.serial_number, c.date, [{vec}] AS features FROM c, m, rg"
    )


MINMAX_UNIT_SQL = _observed_sql(
    lambda f: f"CASE WHEN m.{f}_mx = m.{f}_mn THEN 0.0 ELSE (coalesce(CAST(c.{f} AS DOUBLE), 0.0) - "
    f"CAST(m.{f}_mn AS DOUBLE)) / (CAST(m.{f}_mx AS DOUBLE) - CAST(m.{f}_mn AS DOUBLE)) END"
)


def minmax_to_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed min/max scaling stretched into each feature's given range."""
    clean = clean_readings(tables.drive_readings(spark, tables_dir), ["serial_number", "date", *FEATURES])
    ranges = scaling.collect_ranges(tables.feature_ranges(spark, tables_dir))
    bounds = collect_observed_bounds(clean)
    cols = [scaling.minmax_to_range_scaled(f, *bounds[f], *ranges[f]) for f in FEATURES]
    return clean.select("serial_number", "date", F.array(*cols).alias("features"))


MINMAX_TO_RANGE_SQL = _observed_sql(
    lambda f: f"CASE WHEN m.{f}_mx = m.{f}_mn THEN rg.{f}_lo ELSE rg.{f}_lo + (rg.{f}_hi - rg.{f}_lo) * "
    f"(coalesce(CAST(c.{f} AS DOUBLE), 0.0) - CAST(m.{f}_mn AS DOUBLE)) / "
    f"(CAST(m.{f}_mx AS DOUBLE) - CAST(m.{f}_mn AS DOUBLE)) END"
)


def scaled_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings mapped into the unit scale of the feature-range table.

    Fails when a feature has no range.
    """
    clean = clean_readings(tables.drive_readings(spark, tables_dir), ["serial_number", "date", "vault_id", *FEATURES])
    bounds = scaling.collect_ranges(tables.feature_ranges(spark, tables_dir))
    return clean.select(
        "serial_number", "date", "vault_id", F.array(*scaling.range_scaled_columns(bounds)).alias("features")
    )


SCALED_READINGS_SQL = (
    "SELECT serial_number, date, vault_id, ["
    + ", ".join(f"v{i}" for i in range(len(FEATURES)))
    + f"] AS features FROM ({SCALED_CLEAN_SQL})"
)


SCALED_READINGS_STREAM_SQL = (
    "SELECT serial_number, date, vault_id, ingest_batch, ["
    + ", ".join(f"v{i}" for i in range(len(FEATURES)))
    + f"] AS features FROM ({SCALED_CLEAN_SQL})"
)


def centroid_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial centroids as cluster id and one 34-value vector."""
    return centroid_table(tables.initial_centroids(spark, tables_dir))


CENTROID_VECTORS_SQL = (
    "SELECT cluster, [" + ", ".join(f"CAST({f} AS DOUBLE)" for f in FEATURES) + "] AS centroid FROM initial_centroids"
)
