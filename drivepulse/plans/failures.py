"""Failure-count jobs (Query 1 on tables): per vault and day, per sliding
30-day window (by vault, and by vault and model), trailing NF per vault and
day, the top vaults of every day, and NF attached to each clean reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivepulse.operators import failures as FL
from drivepulse.operators.readings import clean_readings
from drivepulse.plans.sqltext import CLEAN_READINGS_SQL, TRIM_MODEL
from drivepulse.sources import tables


def daily_vault_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct failing drives per vault and UTC day."""
    return FL.daily_vault_failures(tables.drive_readings(spark, tables_dir))


DAILY_VAULT_FAILURES_SQL = """
SELECT vault_id, to_timestamp(CAST(floor(epoch(date) / 86400) AS BIGINT) * 86400) AS day,
       count(DISTINCT serial_number) AS failures
FROM drive_readings WHERE date IS NOT NULL AND failure = 1 GROUP BY 1, 2
"""


def vault_failures_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per vault in every 30-day window sliding by one day."""
    events = FL.failure_events(tables.drive_readings(spark, tables_dir))
    return FL.sliding_window_counts(events, ["vault_id"])


VAULT_FAILURES_WINDOW_SQL = """
WITH f AS (SELECT DISTINCT vault_id, serial_number, date FROM drive_readings
           WHERE date IS NOT NULL AND failure = 1)
SELECT vault_id, to_timestamp((CAST(floor(epoch(date) / 86400) AS BIGINT) - i) * 86400) AS window_start,
       count(*) AS total_failures
FROM f CROSS JOIN range(0, 30) AS t(i) GROUP BY 1, 2
"""


def vault_failures_by_model_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per vault and (trimmed) model in every sliding 30-day window."""
    events = FL.failure_events(tables.drive_readings(spark, tables_dir), extra=["model"])
    return FL.sliding_window_counts(events, ["vault_id", "model"])


VAULT_FAILURES_BY_MODEL_WINDOW_SQL = f"""
WITH f AS (SELECT DISTINCT vault_id, {TRIM_MODEL} AS model, serial_number, date FROM drive_readings
           WHERE date IS NOT NULL AND failure = 1)
SELECT vault_id, model,
       to_timestamp((CAST(floor(epoch(date) / 86400) AS BIGINT) - i) * 86400) AS window_start,
       count(*) AS total_failures
FROM f CROSS JOIN range(0, 30) AS t(i) GROUP BY 1, 2, 3
"""


def trailing_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NF of every vault on every day: failures in the 30 days before it."""
    return FL.trailing_failures(tables.drive_readings(spark, tables_dir))


_SPAN_CTES = """
r AS (SELECT * FROM drive_readings WHERE date IS NOT NULL),
b AS (SELECT CAST(floor(min(epoch(date)) / 86400) AS BIGINT) AS lo,
             CAST(floor(max(epoch(date)) / 86400) AS BIGINT) AS hi FROM r),
f AS (SELECT DISTINCT vault_id, serial_number, date, CAST(floor(epoch(date) / 86400) AS BIGINT) AS d
      FROM r WHERE failure = 1),
days AS (SELECT unnest(range(lo, hi + 1)) AS d FROM b)
"""

TRAILING_FAILURES_SQL = f"""
WITH {_SPAN_CTES},
g AS (SELECT v.vault_id, days.d FROM (SELECT DISTINCT vault_id FROM r) v, days)
SELECT g.vault_id, to_timestamp(g.d * 86400) AS day, count(f.serial_number) AS nf
FROM g LEFT JOIN f ON f.vault_id IS NOT DISTINCT FROM g.vault_id AND f.d BETWEEN g.d - 30 AND g.d - 1
GROUP BY g.vault_id, g.d
"""


def top_vaults_by_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day, the five vaults with the most failures in the 30 days before it."""
    return FL.top_vaults(tables.drive_readings(spark, tables_dir), top=5)


TOP_VAULTS_BY_FAILURES_SQL = f"""
WITH {_SPAN_CTES},
n AS (SELECT f.vault_id, days.d, count(*) AS nf FROM days JOIN f ON f.d BETWEEN days.d - 30 AND days.d - 1
      GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY nf DESC, vault_id) AS rank FROM n)
SELECT to_timestamp(d * 86400) AS day, CAST(rank AS INTEGER) AS rank, vault_id, nf FROM k WHERE rank <= 5
"""


def readings_with_vault_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean reading with its vault's failure count over the 30 days before it."""
    clean = clean_readings(
        tables.drive_readings(spark, tables_dir), ["serial_number", "date", "vault_id", "failure"]
    )
    return FL.with_vault_failures(clean).select("serial_number", "date", "vault_id", "failure", "nf")


READINGS_WITH_VAULT_FAILURES_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
cd AS (SELECT *, CAST(floor(epoch(date) / 86400) AS BIGINT) AS d FROM c)
SELECT a.serial_number, a.date, a.vault_id, a.failure, count(f.serial_number) AS nf
FROM cd a LEFT JOIN cd f ON f.vault_id = a.vault_id AND f.failure = 1 AND f.d BETWEEN a.d - 30 AND a.d - 1
GROUP BY a.serial_number, a.date, a.vault_id, a.failure
"""
