"""Readers for the telemetry tables of a folder (``<folder>/<name>.parquet``).

Every reader applies the fixed schema of its table, so a file with other
types fails loudly instead of being coerced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from drivepulse import schema as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None


def drive_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drive_readings", S.READINGS_SCHEMA)


def drive_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drive_batches", S.BATCH_SCHEMA)


def initial_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "initial_centroids", S.CENTROIDS_SCHEMA)


def feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_ranges", S.RANGES_SCHEMA)


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines", S.TEXT_SCHEMA)


def course_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "course_credits", S.CREDITS_SCHEMA)


def weighted_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weighted_points", S.POINTS_SCHEMA)


def drive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drive_inventory", S.INVENTORY_SCHEMA)
