"""Failure counts per vault in sliding 30-day windows, over readings that arrive
in deliveries, with a 31-day watermark.

When a delivery arrives, the watermark is the latest date of all readings of
earlier deliveries, healthy ones included, minus 31 days.  A failure counts in
those of its windows that end after the watermark of its first delivery.  A
trigger may hold one delivery, a part of one or several: the deliveries are told
by their ``ingest_batch`` number, so files and tasks do not matter.

Each trigger logs, under its own number, what it adds to the counts, the latest
date of each delivery, the failures it has counted, and how many readings of each
delivery came too late for any window.  A trigger run again replaces its own rows, so a restart
neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivepulse.functions.time import day_from_number, day_number
from drivepulse.schema import READINGS_SCHEMA
from drivepulse.session import new_work_dir
from drivepulse.streaming.common import EpochLog, file_stream, run_until_caught_up, table_source

WINDOW_DAYS = 30
WATERMARK_DAYS = 31


class VaultFailureCounter:
    """The step of one trigger, with its logs below ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.counts = EpochLog(spark, f"{out_dir}/counts", "vault_id int, window_day bigint, added bigint")
        self.failures = EpochLog(spark, f"{out_dir}/failures", "serial_number string, day bigint")
        self.deliveries = EpochLog(spark, f"{out_dir}/deliveries", "ingest_batch bigint, latest bigint")
        self.late = EpochLog(spark, f"{out_dir}/late_rows", "ingest_batch bigint, rows_dropped bigint")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        dated = batch.where("date is not null").withColumn("day", day_number("date"))
        self.deliveries.write(dated.groupBy("ingest_batch").agg(F.max("day").alias("latest")), epoch)
        # One row for each delivery: a small table, scanned in order.
        known = self.deliveries.read(before=epoch + 1).groupBy("ingest_batch").agg(F.max("latest").alias("latest"))
        earlier = Window.orderBy("ingest_batch").rowsBetween(Window.unboundedPreceding, -1)
        marks = known.select("ingest_batch", (F.max("latest").over(earlier) - WATERMARK_DAYS).alias("mark"))
        placed = dated.select("ingest_batch", "vault_id", "serial_number", "day", "failure").join(marks, "ingest_batch")
        too_late = F.col("day") + WINDOW_DAYS <= F.col("mark")
        self.late.write(placed.groupBy("ingest_batch").agg(F.count_if(too_late).alias("rows_dropped")), epoch)

        first = F.min(F.struct("ingest_batch", "vault_id", "mark")).alias("first")
        failed = placed.where("failure = 1").groupBy("serial_number", "day").agg(first)
        fresh = failed.join(self.failures.read(before=epoch).drop("epoch"), ["serial_number", "day"], "left_anti")
        starts = F.explode(F.sequence(F.col("day") - WINDOW_DAYS + 1, F.col("day"))).alias("window_day")
        windows = fresh.select("first.vault_id", "first.mark", starts)
        is_open = F.col("mark").isNull() | (F.col("window_day") + WINDOW_DAYS > F.col("mark"))
        self.counts.write(windows.where(is_open).groupBy("vault_id", "window_day").agg(F.count("*").alias("added")), epoch)
        self.failures.write(fresh.select("serial_number", "day"), epoch)

    def current(self) -> DataFrame:
        """``(vault_id, window_start, total_failures)`` after the last trigger."""
        totals = self.counts.read().groupBy("vault_id", "window_day").agg(F.sum("added").alias("total_failures"))
        return totals.select("vault_id", day_from_number("window_day").alias("window_start"), "total_failures")


def run_vault_failure_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                             name_glob: str | None = None, max_files_per_trigger: int | None = None) -> VaultFailureCounter:
    """Take in all readings that arrived since the last run with the same folders."""
    readings = file_stream(spark, source, READINGS_SCHEMA, name_glob, max_files_per_trigger)
    counter = VaultFailureCounter(spark, out_dir)
    run_until_caught_up(readings.writeStream.foreachBatch(counter), checkpoint)
    return counter


def vault_failures_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure counts per vault and window, late failures left out of closed windows."""
    work = new_work_dir(spark, "vault-failure-stream")
    folder, name = table_source(spark, tables_dir, "drive_readings")
    return run_vault_failure_stream(spark, folder, f"{work}/out", f"{work}/checkpoint", name).current()


# A failure (serial_number, date) counts in window w if w ends after the
# watermark at its first arrival; the watermark of delivery k is the latest
# date of earlier deliveries minus 31 days.
VAULT_FAILURES_WINDOW_STREAM_SQL = """
WITH d AS (SELECT * FROM drive_readings WHERE date IS NOT NULL),
b AS (SELECT ingest_batch, max(epoch(date)) AS mx FROM d GROUP BY 1),
w AS (SELECT ingest_batch, coalesce(max(mx) OVER (ORDER BY ingest_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - 31 * 86400, -1e18) AS wm FROM b),
f AS (SELECT serial_number, date, arg_min(vault_id, ingest_batch) AS vault_id, min(ingest_batch) AS k0
      FROM d WHERE failure = 1 GROUP BY 1, 2),
x AS (SELECT f.vault_id, CAST(floor(epoch(f.date) / 86400) AS BIGINT) - i AS s, w.wm
      FROM f JOIN w ON w.ingest_batch = f.k0 CROSS JOIN range(0, 30) AS t(i))
SELECT vault_id, to_timestamp(s * 86400) AS window_start, count(*) AS total_failures
FROM x WHERE (s + 30) * 86400 > wm GROUP BY 1, 2
"""
