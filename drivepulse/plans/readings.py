"""Jobs over raw readings: ingest into a clean table, quarantine, duplicate
and failure reports, late-arrival audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivepulse import schema as S
from drivepulse.functions.time import utc_day
from drivepulse.operators import readings as R
from drivepulse.plans.sqltext import FEATURE_LIST, INGEST_ORDER, TRIM_MODEL
from drivepulse.session import new_work_dir
from drivepulse.sources import tables
from drivepulse.sources.tables import read_if_present


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Write clean readings partitioned by UTC day, replacing only the days present.

    Re-running with the same input rewrites the same day folders with the
    same rows, so a retry or restart leaves the table as it was.
    """
    # Range-partitioned on (day, drive): a large day spreads over several
    # tasks instead of landing in one, and each task writes few day folders.
    (
        clean.withColumn("day", F.date_format(utc_day("date"), "yyyy-MM-dd"))
        .repartitionByRange("day", "serial_number")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.READINGS_SCHEMA).option("basePath", path).parquet(path).select(
        *S.READINGS_COLUMNS
    )


def _merge_quarantine(spark: SparkSession, bad: DataFrame, path: str) -> None:
    """Add bad rows to those stored of the same ingest batches.

    Repeats are numbered, so that a delivery taken in again adds nothing, while
    another part of an ingest batch leaves the rows of the first part in place.
    """
    fields = bad.columns
    bad = bad.withColumn("copy", F.row_number().over(Window.partitionBy(*fields).orderBy(F.lit(1))))
    stored = read_if_present(spark, path)
    if stored is not None:
        touched = stored.join(bad.select("ingest_batch").distinct(), "ingest_batch", "left_semi")
        merged = new_work_dir(spark, "merged-quarantine")
        touched.select(bad.columns).unionByName(bad).distinct().write.parquet(merged)
        bad = spark.read.parquet(merged)
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_batch").parquet(path)


def ingest_readings(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Split raw readings into the clean table and the quarantine table.

    Both are written (clean by day, quarantine by ingest batch) and the clean table is returned as read
    back from storage.  A later delivery is merged with the stored rows of the
    days it touches; the merged days are written aside first, because a table
    cannot be read while it is overwritten.
    """
    clean = R.ingest(raw)
    if read_if_present(spark, clean_path) is not None:
        days = clean.select(utc_day("date").alias("date")).distinct()
        stored = read_clean_table(spark, clean_path).join(days, "date", "left_semi").select(*S.READINGS_COLUMNS)
        merged = new_work_dir(spark, "merged-days")
        R.ingest(stored.unionByName(clean.select(*S.READINGS_COLUMNS))).write.parquet(merged)
        clean = spark.read.parquet(merged)
    write_clean_table(clean, clean_path)
    _merge_quarantine(spark, R.quarantine(raw), quarantine_path)
    return read_clean_table(spark, clean_path)


def readings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings table (one row per drive and day) from raw deliveries."""
    work = new_work_dir(spark, "readings-ingest")
    raw = tables.drive_readings(spark, tables_dir)
    return ingest_readings(spark, raw, f"{work}/clean", f"{work}/quarantine")


READINGS_INGEST_SQL = (
    f"SELECT date, serial_number, {TRIM_MODEL} AS model, failure, vault_id, {FEATURE_LIST}, ingest_batch "
    "FROM (SELECT *, row_number() OVER (PARTITION BY serial_number, date "
    f"ORDER BY {INGEST_ORDER}) AS rn_ FROM drive_readings "
    "WHERE date IS NOT NULL AND serial_number IS NOT NULL AND vault_id IS NOT NULL AND failure IN (0, 1)) "
    "WHERE rn_ = 1"
)


def readings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cannot enter the clean table, with the first reason."""
    return R.quarantine(tables.drive_readings(spark, tables_dir))


READINGS_QUARANTINE_SQL = """
SELECT serial_number, date, vault_id, ingest_batch,
  CASE WHEN date IS NULL THEN 'null_date'
       WHEN serial_number IS NULL THEN 'null_serial'
       WHEN vault_id IS NULL THEN 'null_vault'
       ELSE 'bad_failure' END AS reason
FROM drive_readings
WHERE date IS NULL OR serial_number IS NULL OR vault_id IS NULL OR failure IS NULL OR failure NOT IN (0, 1)
"""


def duplicate_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drives and days delivered more than once, and whether the copies disagree."""
    return R.duplicate_report(tables.drive_readings(spark, tables_dir))


_OTHERS = ", ".join(c for c in S.READINGS_COLUMNS if c not in ("serial_number", "date", "ingest_batch"))

DUPLICATE_READINGS_REPORT_SQL = f"""
SELECT serial_number, date, count(*) AS copies, count(DISTINCT ingest_batch) AS batches,
       count(DISTINCT r_) > 1 AS conflicting
FROM (SELECT *, ROW({_OTHERS}) AS r_ FROM drive_readings WHERE date IS NOT NULL)
GROUP BY serial_number, date HAVING count(*) >= 2
"""


def drive_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drive failure event once: drive, day, model, vault."""
    return R.failure_list(tables.drive_readings(spark, tables_dir))


DRIVE_FAILURES_SQL = f"""
SELECT serial_number, date, {TRIM_MODEL} AS model, vault_id, failure FROM (
  SELECT *, row_number() OVER (PARTITION BY serial_number, date
     ORDER BY ingest_batch, model NULLS FIRST, vault_id NULLS FIRST, failure NULLS FIRST) AS rn_
  FROM drive_readings WHERE date IS NOT NULL AND failure <> 0) WHERE rn_ = 1
"""


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that a stream read in ingest-batch order would see behind its 31-day watermark."""
    return R.late_rows(tables.drive_readings(spark, tables_dir), watermark_days=31)


LATE_READINGS_SQL = f"""
WITH d AS (SELECT * FROM drive_readings WHERE date IS NOT NULL),
b AS (SELECT ingest_batch, max(epoch(date)) AS mx FROM d GROUP BY ingest_batch),
w AS (SELECT ingest_batch, max(mx) OVER (ORDER BY ingest_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - 31 * 86400 AS wm FROM b)
SELECT serial_number, date, vault_id, failure, d.ingest_batch,
       CAST(floor((w.wm - epoch(date)) / 86400) AS INTEGER) AS behind_days
FROM d JOIN w ON d.ingest_batch = w.ingest_batch
WHERE w.wm IS NOT NULL AND epoch(date) < w.wm
"""

