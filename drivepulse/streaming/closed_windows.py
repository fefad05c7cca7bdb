"""Failures per vault in 30-day windows, each reported once, when it can no longer change.

The watermark follows the latest date of all readings at a distance of 31 days.
Spark holds the counts of open windows in its state store; when the watermark has
passed the end of a window, its count is appended to the result table and the
state dropped.  A failure delivered again is not counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivepulse.schema import READINGS_SCHEMA
from drivepulse.streaming.common import file_stream, run_until_caught_up

RESULT_DDL = "vault_id int, window_start timestamp, total_failures bigint"


def closed_window_counts(readings: DataFrame) -> DataFrame:
    """``(vault_id, window_start, total_failures)`` of a stream of readings, for append output."""
    dated = readings.where("date is not null").withWatermark("date", "31 days")
    # This names the date, as Spark would put a filter on other columns below the
    # watermark, which healthy readings must move on too.
    failed = dated.where(F.when(F.col("failure") == 1, F.col("date")).isNotNull())
    events = failed.select("serial_number", "date", "vault_id").dropDuplicates(["serial_number", "date"])
    counts = events.groupBy("vault_id", F.window("date", "30 days", "1 day")).agg(F.count("*").alias("total_failures"))
    return counts.select("vault_id", F.col("window.start").alias("window_start"), "total_failures")


def report_closed_windows(spark: SparkSession, source: str, table: str, checkpoint: str, files_at_once: int | None = None) -> DataFrame:
    """Take in what has arrived in ``source`` since the last call, and append the windows that closed; returns all of them."""
    readings = file_stream(spark, source, READINGS_SCHEMA, max_files_per_trigger=files_at_once)
    writer = closed_window_counts(readings).writeStream.format("parquet").option("path", table).outputMode("append")
    run_until_caught_up(writer, checkpoint)
    return spark.read.schema(RESULT_DDL).parquet(table)
