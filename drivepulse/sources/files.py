"""Text-format sources and sinks: header CSV readings, JSON-lines envelopes,
plain text lines.

Readers always apply the fixed schema: no inference, so values above
2**31 - 1 stay 64-bit and header lines never become rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivepulse import schema as S

CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": CSV_TIMESTAMP,
    "timeZone": "UTC",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_readings_csv(readings: DataFrame, path: str, folder_by: str | None = None) -> None:
    """Readings as header CSV: UTC ISO dates, nulls as empty fields, spaces kept.

    With ``folder_by`` each value of that column has files in a folder of its own.
    """
    rows, folders = readings.select(*S.READINGS_COLUMNS), []
    if folder_by:
        rows = readings.select(*S.READINGS_COLUMNS, F.col(folder_by).alias("folder")).repartitionByRange("folder", "serial_number")
        folders = ["folder"]
    rows.write.mode("overwrite").partitionBy(*folders).options(**_CSV_OPTIONS).csv(path)


#: What the reader puts for a quoted empty field, so that it can be told from null.
_EMPTY_TEXT = "\x01empty"
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"emptyValue": _EMPTY_TEXT, "multiLine": "true", "mode": "FAILFAST"}


def _with_empty_text(rows: DataFrame) -> DataFrame:
    texts = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Values may hold line breaks, so a file is read by one task: keep files small."""
    return _with_empty_text(spark.read.schema(S.READINGS_SCHEMA).options(**_CSV_READ_OPTIONS).csv(path))


def stream_readings_csv(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings from header CSV files as they arrive in a folder."""
    reader = spark.readStream.schema(S.READINGS_SCHEMA).options(**_CSV_READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_empty_text(reader.csv(path))


def write_envelopes_json(batches: DataFrame, path: str) -> None:
    """One JSON object per batch and line; nested fields keep their names."""
    batches.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_envelopes_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.BATCH_SCHEMA).option("mode", "FAILFAST").json(path)


def write_text(lines: DataFrame, path: str) -> None:
    lines.select("value").write.mode("overwrite").option("lineSep", "\n").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines split at ``\\n`` only, so carriage returns and tabs stay in place."""
    return spark.read.option("lineSep", "\n").text(path)
