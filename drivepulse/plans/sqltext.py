"""Shared SQL fragments (DuckDB dialect) for the checking queries."""

from __future__ import annotations

from drivepulse.schema import FEATURES

# UTC day number and midnight of a timestamp column.
DAY_NO = "CAST(floor(epoch({c}) / 86400) AS BIGINT)"
DAY_TS = "to_timestamp({n} * 86400)"

TRIM_MODEL = r"regexp_replace(model, '^\s+|\s+$', '', 'g')"

_REST = ["model", "failure", "vault_id", *FEATURES]


def _order(model_expr: str = "model") -> str:
    cols = ["ingest_batch", model_expr, *_REST[1:]]
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


# Clean readings: dated rows, one per (serial_number, date), lowest
# ingest_batch; ties broken by the remaining columns, nulls first.
CLEAN_READINGS_SQL = (
    "SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY serial_number, date "
    f"ORDER BY {_order()}) AS rn_ FROM drive_readings WHERE date IS NOT NULL) WHERE rn_ = 1"
)

FEATURE_LIST = ", ".join(FEATURES)


def scaled_vector_sql(prefix: str = "") -> str:
    """DuckDB list of the 34 range-scaled readings of a row (``r`` = ranges pivot)."""
    parts = [
        f"(coalesce(CAST({prefix}{f} AS DOUBLE), 0.0) - rg.{f}_lo) / (rg.{f}_hi - rg.{f}_lo)" for f in FEATURES
    ]
    return "[" + ", ".join(parts) + "]"


# One-row pivot of feature_ranges: <feature>_lo and <feature>_hi columns.
RANGES_PIVOT_SQL = "SELECT " + ", ".join(
    f"max(CASE WHEN \"column\" = '{f}' THEN \"min\" END) AS {f}_lo, "
    f"max(CASE WHEN \"column\" = '{f}' THEN \"max\" END) AS {f}_hi"
    for f in FEATURES
) + " FROM feature_ranges"

INGEST_ORDER = _order(TRIM_MODEL)

# Clean readings with the 34 range-scaled values v0..v33.
SCALED_CLEAN_SQL = (
    "SELECT c.*, "
    + ", ".join(
        f"(coalesce(CAST(c.{f} AS DOUBLE), 0.0) - rg.{f}_lo) / (rg.{f}_hi - rg.{f}_lo) AS v{i}"
        for i, f in enumerate(FEATURES)
    )
    + f" FROM ({CLEAN_READINGS_SQL}) c, ({RANGES_PIVOT_SQL}) rg"
)

# Initial centroids as cluster, c0..c33.
CENTROIDS_SQL = "SELECT cluster, " + ", ".join(
    f"CAST({f} AS DOUBLE) AS c{i}" for i, f in enumerate(FEATURES)
) + " FROM initial_centroids"

# Squared distance of a scaled row ``s`` to a centroid ``k``, summed in feature order.
D2_EXPR = " + ".join(f"(s.v{i} - k.c{i}) * (s.v{i} - k.c{i})" for i in range(len(FEATURES)))

# Nearest initial centroid of every clean reading (ties to the lowest id).
NEAREST_SQL = f"""
SELECT * EXCLUDE (rn_) FROM (
  SELECT s.serial_number, s.date, s.vault_id, s.model, s.failure, k.cluster, {D2_EXPR} AS d2,
         row_number() OVER (PARTITION BY s.serial_number, s.date ORDER BY {D2_EXPR}, k.cluster) AS rn_
  FROM ({SCALED_CLEAN_SQL}) s, ({CENTROIDS_SQL}) k) WHERE rn_ = 1
"""

# Each drive's latest clean reading with its nearest centroid.
LATEST_NEAREST_SQL = f"""
SELECT * EXCLUDE (rn2_) FROM (
  SELECT n.*, row_number() OVER (PARTITION BY serial_number ORDER BY date DESC) AS rn2_ FROM ({NEAREST_SQL}) n)
WHERE rn2_ = 1
"""

MEAN_VECTOR_SQL = "[" + ", ".join(f"avg(s.v{i})" for i in range(len(FEATURES))) + "]"
CENTROID_VECTOR_SQL = "[" + ", ".join(f"k.c{i}" for i in range(len(FEATURES))) + "]"
