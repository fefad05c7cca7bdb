"""Daily drive files (CSV with a header line) taken into a readings table as they arrive.

Spark's file sink keeps track of what was written, so a stop between two files, or
a file taken in again after a failure, neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivepulse.schema import READINGS_SCHEMA
from drivepulse.sources.files import stream_readings_csv
from drivepulse.streaming.common import run_until_caught_up


def check_readings_stream(readings: DataFrame) -> DataFrame:
    """The stream itself, if it is one and has the columns and types of drive readings in their order."""
    if not readings.isStreaming:
        raise ValueError("the readings are a table, not a stream")
    found, wanted = ([(f.name, f.dataType.simpleString()) for f in s.fields] for s in (readings.schema, READINGS_SCHEMA))
    if found != wanted:
        odd = sorted(set(found) ^ set(wanted)) or ["the order of the columns"]
        raise ValueError(f"the stream does not hold drive readings: {odd}")
    return readings


def take_in_readings(readings: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append all readings that have arrived in the stream since the last call; returns the table."""
    writer = check_readings_stream(readings).writeStream.format("parquet").option("path", table).outputMode("append")
    run_until_caught_up(writer, checkpoint)
    return readings.sparkSession.read.schema(READINGS_SCHEMA).parquet(table)


def take_in_drive_files(spark: SparkSession, folder: str, table: str, checkpoint: str, files_at_once: int | None = None) -> DataFrame:
    """Append the drive files that are new in ``folder`` to the readings table; a header that differs is an error."""
    return take_in_readings(stream_readings_csv(spark, folder, files_at_once), table, checkpoint)
