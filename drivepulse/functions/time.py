"""UTC day arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day(ts: Column | str) -> Column:
    """Midnight (UTC) of the day holding timestamp ``ts``."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_DAY)))


def day_number(ts: Column | str) -> Column:
    """Whole UTC days since 1970-01-01 (a bigint that orders like the days)."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("bigint")


def day_from_number(n: Column | str) -> Column:
    """Midnight (UTC) of day number ``n``."""
    col = F.col(n) if isinstance(n, str) else n
    return F.timestamp_seconds(col * F.lit(SECONDS_PER_DAY))
