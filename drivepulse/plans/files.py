"""Round trips through the text formats: readings as CSV, envelopes as JSON
lines, free text as plain text.  Each writes to a fresh folder of its own
and returns what it reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivepulse.schema import READINGS_COLUMNS
from drivepulse.session import new_work_dir
from drivepulse.sources import files, tables


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive readings written as header CSV and read back with the fixed schema."""
    path = new_work_dir(spark, "readings-csv")
    files.write_readings_csv(tables.drive_readings(spark, tables_dir), path)
    return files.read_readings_csv(spark, path).select(*READINGS_COLUMNS)


CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(READINGS_COLUMNS) + " FROM drive_readings"


def json_envelope_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch envelopes written as JSON lines and read back with the message schema."""
    path = new_work_dir(spark, "envelopes-json")
    files.write_envelopes_json(tables.drive_batches(spark, tables_dir), path)
    return files.read_envelopes_json(spark, path)


JSON_ENVELOPE_ROUNDTRIP_SQL = "SELECT seq_id, last, day_end, vault_ids, cluster_ids, states FROM drive_batches"


def text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines saved as a plain text folder and read back as lines."""
    path = new_work_dir(spark, "text-lines")
    files.write_text(tables.text_lines(spark, tables_dir), path)
    return files.read_text(spark, path)


TEXT_ROUNDTRIP_SQL = "SELECT value FROM text_lines"
