"""Cleaning raw daily readings.

Raw deliveries hold exact repeats, re-deliveries in later ingest batches,
late rows and a few rows with a null date.  A *clean reading* is one row per
``(serial_number, date)`` with a non-null date, taken from the row of the
lowest ``ingest_batch``.

The pick is an aggregate of ``min(struct(ingest_batch, ...))`` per key: it
is combined map-side, so even a key repeated across a third of the input is
reduced before the shuffle, and ties between rows of one ingest batch are
broken the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivepulse.functions.time import SECONDS_PER_DAY
from drivepulse.operators.sequence import prefix_aggregate
from drivepulse.schema import READINGS_COLUMNS

BAD_REASONS = ["null_date", "null_serial", "null_vault", "bad_failure"]


def strip_spaces(col: str | Column) -> Column:
    """Remove leading and trailing white space (inner spaces stay)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def pick_lowest_batch(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: ``columns`` of the row with the lowest ingest batch."""
    rest = [c for c in columns if c not in keys and c != "ingest_batch"]
    picked = df.groupBy(*keys).agg(F.min(F.struct("ingest_batch", *rest)).alias("_row"))
    out = [F.col(k) for k in keys] + [F.col(f"_row.{c}").alias(c) for c in rest]
    if "ingest_batch" in columns:
        out.append(F.col("_row.ingest_batch").alias("ingest_batch"))
    return picked.select(*out).select(*columns)


def clean_readings(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Readings with a date, one per (serial_number, date), lowest ingest batch.

    Only ``columns`` are carried (all reading columns by default), so the
    scan reads no more than the caller needs.
    """
    wanted = list(columns) if columns is not None else list(READINGS_COLUMNS)
    for k in ("serial_number", "date"):
        if k not in wanted:
            wanted.append(k)
    src = raw.filter(F.col("date").isNotNull())
    return pick_lowest_batch(src, ["serial_number", "date"], wanted)


def bad_reason() -> Column:
    """First reason a raw row cannot enter the clean table, else null."""
    return (
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.col("serial_number").isNull(), F.lit("null_serial"))
        .when(F.col("vault_id").isNull(), F.lit("null_vault"))
        .when(F.col("failure").isNull() | ~F.col("failure").isin(0, 1), F.lit("bad_failure"))
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be cleaned, each with its reason (repeats kept)."""
    return (
        raw.withColumn("reason", bad_reason())
        .filter(F.col("reason").isNotNull())
        .select("serial_number", "date", "vault_id", "ingest_batch", "reason")
    )


def ingest(raw: DataFrame) -> DataFrame:
    """The clean readings table: good rows only, one per drive and day.

    ``model`` loses outer white space; everything else is kept as read.
    """
    good = raw.filter(bad_reason().isNull()).withColumn("model", strip_spaces("model"))
    return pick_lowest_batch(good, ["serial_number", "date"], READINGS_COLUMNS)


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Drives and days delivered more than once.

    ``conflicting`` compares the smallest and largest row (as structs of all
    columns but the ingest batch) with null-safe equality: they differ
    exactly when some two rows differ.
    """
    others = [c for c in READINGS_COLUMNS if c not in ("serial_number", "date", "ingest_batch")]
    row = F.struct(*others)
    return (
        raw.filter(F.col("date").isNotNull())
        .groupBy("serial_number", "date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("ingest_batch").alias("batches"),
            F.min(row).alias("_lo"),
            F.max(row).alias("_hi"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            "serial_number",
            "date",
            "copies",
            "batches",
            (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
        )
    )


def failure_list(raw: DataFrame) -> DataFrame:
    """Every drive failure once: the row of the lowest ingest batch per drive and day."""
    src = raw.filter(F.col("date").isNotNull() & (F.col("failure") != 0))
    picked = pick_lowest_batch(
        src, ["serial_number", "date"], ["serial_number", "date", "model", "vault_id", "failure", "ingest_batch"]
    )
    return picked.select(
        "serial_number", "date", strip_spaces("model").alias("model"), "vault_id", "failure"
    )


def late_rows(raw: DataFrame, watermark_days: int = 31) -> DataFrame:
    """Rows that arrive behind the event-time watermark of a stream read in
    ingest-batch order.

    The watermark of batch ``k`` is the latest date of all batches before it
    minus ``watermark_days``; the per-batch maxima (one row per batch) are
    scanned with a distributed prefix maximum.
    """
    dated = raw.filter(F.col("date").isNotNull())
    per_batch = dated.groupBy("ingest_batch").agg(F.max(F.unix_seconds("date")).alias("_max_s"))
    marks = prefix_aggregate(per_batch, "ingest_batch", "_max_s", "_seen_s", kind="max", exclusive=True)
    marks = marks.select(
        "ingest_batch", (F.col("_seen_s") - F.lit(watermark_days * SECONDS_PER_DAY)).alias("_wm_s")
    ).filter(F.col("_wm_s").isNotNull())
    late = dated.join(marks, "ingest_batch").filter(F.unix_seconds("date") < F.col("_wm_s"))
    return late.select(
        "serial_number",
        "date",
        "vault_id",
        "failure",
        "ingest_batch",
        F.floor((F.col("_wm_s") - F.unix_seconds("date")) / F.lit(SECONDS_PER_DAY)).cast("int").alias("behind_days"),
    )
