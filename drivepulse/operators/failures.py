"""Drive failure counts per vault: daily, sliding 30-day windows, trailing NF.

All window forms are built from *daily panes*: failures are first reduced to
one count per (vault, day), and only those counts are expanded to the 30
windows (or 30 following days) they belong to.  Healthy readings, the vast
majority, are filtered out before any expansion, and the expansion factor
applies to days, not to rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivepulse.functions.time import day_from_number, day_number
from drivepulse.operators.readings import strip_spaces

WINDOW_DAYS = 30


def failure_events(readings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct failures: (vault_id, *extra, serial_number, date) with failure = 1."""
    cols = ["vault_id", *extra, "serial_number", "date"]
    src = readings.filter(F.col("date").isNotNull() & (F.col("failure") == 1))
    if "model" in extra:
        src = src.withColumn("model", strip_spaces("model"))
    return src.select(*cols).distinct()


def daily_counts(events: DataFrame, keys: Sequence[str] = ("vault_id",)) -> DataFrame:
    """Failures per key and UTC day number (``day_no``), column ``n``."""
    return events.groupBy(*keys, day_number("date").alias("day_no")).agg(F.count(F.lit(1)).alias("n"))


def daily_vault_failures(readings: DataFrame) -> DataFrame:
    """Per vault and UTC day: distinct drives failing that day."""
    events = readings.filter(F.col("date").isNotNull() & (F.col("failure") == 1))
    return (
        events.groupBy("vault_id", day_number("date").alias("day_no"))
        .agg(F.countDistinct("serial_number").alias("failures"))
        .select("vault_id", day_from_number("day_no").alias("day"), "failures")
    )


def sliding_window_counts(
    events: DataFrame, keys: Sequence[str] = ("vault_id",), window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Failures per key in every ``window_days``-day window sliding by one day.

    A window starts at a UTC midnight and holds ``start <= date < start +
    window_days``; a failure on day ``d`` lies in the windows starting on days
    ``d - window_days + 1`` to ``d``.  Windows without failures have no row.
    """
    panes = daily_counts(events, keys)
    expanded = panes.select(
        *keys, "day_no", "n", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("_k")
    ).withColumn("start_no", F.col("day_no") - F.col("_k"))
    return (
        expanded.groupBy(*keys, "start_no")
        .agg(F.sum("n").alias("total_failures"))
        .select(*keys, day_from_number("start_no").alias("window_start"), "total_failures")
    )


def trailing_counts(events: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """NF per (vault_id, day_no) for days with NF > 0.

    A failure on day ``d`` counts for the days ``d + 1`` to ``d + window_days``.
    """
    panes = daily_counts(events)
    return (
        panes.select("vault_id", "n", (F.explode(F.sequence(F.lit(1), F.lit(window_days)))).alias("_k"),
                     "day_no")
        .withColumn("day_no", F.col("day_no") + F.col("_k"))
        .groupBy("vault_id", "day_no")
        .agg(F.sum("n").alias("nf"))
    )


def day_span(readings: DataFrame) -> tuple[int | None, int | None]:
    """First and last UTC day number among dated readings (two scalars)."""
    row = readings.filter(F.col("date").isNotNull()).agg(
        F.min(day_number("date")).alias("lo"), F.max(day_number("date")).alias("hi")
    ).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def trailing_failures(readings: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """NF for every vault and every day from the first to the last date.

    The (vault, day) grid is generated per vault from the two span
    scalars; the NF counts (non-zero days only) are joined onto it.
    """
    dated = readings.filter(F.col("date").isNotNull())
    lo, hi = day_span(dated)
    if lo is None:
        return dated.sparkSession.createDataFrame([], "vault_id int, day timestamp, nf bigint")
    grid = dated.select("vault_id").distinct().select(
        "vault_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day_no")
    )
    nf = trailing_counts(failure_events(dated), window_days).filter(F.col("day_no") <= hi)
    return grid.join(nf, ["vault_id", "day_no"], "left").select(
        "vault_id",
        day_from_number("day_no").alias("day"),
        F.coalesce(F.col("nf"), F.lit(0)).cast("bigint").alias("nf"),
    )


def top_vaults(readings: DataFrame, top: int = 5, window_days: int = WINDOW_DAYS) -> DataFrame:
    """For every day, the ``top`` vaults with the highest NF (> 0), ties to the lower id."""
    dated = readings.filter(F.col("date").isNotNull())
    lo, hi = day_span(dated)
    nf = trailing_counts(failure_events(dated), window_days).filter(
        (F.col("day_no") >= F.lit(lo)) & (F.col("day_no") <= F.lit(hi))
    )
    ranked = nf.withColumn(
        "rank", F.row_number().over(Window.partitionBy("day_no").orderBy(F.desc("nf"), "vault_id"))
    )
    return ranked.filter(F.col("rank") <= top).select(
        day_from_number("day_no").alias("day"), F.col("rank").cast("int").alias("rank"), "vault_id",
        F.col("nf").cast("bigint").alias("nf"),
    )


def with_vault_failures(clean: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Clean readings with ``nf``: failures of their vault in the days before.

    ``clean`` must hold one row per (serial_number, date).  The NF table has
    one row per vault and day with NF > 0 and is joined on (vault, day).
    """
    fails = clean.filter(F.col("failure") == 1).select("vault_id", "serial_number", "date")
    nf = trailing_counts(fails, window_days)
    return (
        clean.withColumn("day_no", day_number("date"))
        .join(nf, ["vault_id", "day_no"], "left")
        .withColumn("nf", F.coalesce(F.col("nf"), F.lit(0)).cast("bigint"))
        .drop("day_no")
    )
