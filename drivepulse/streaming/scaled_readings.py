"""Readings scaled to the feature ranges as they arrive, appended to a table
for clustering.

Each micro-batch keeps one row per (serial_number, date) -- the lowest
ingest batch -- and drops keys already in the table.  The table is
partitioned by day and micro-batch id: the look-up of existing keys reads
only the days present in the micro-batch, and a micro-batch run again
replaces exactly its own rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivepulse.functions import scaling
from drivepulse.functions.time import day_number
from drivepulse.operators.readings import pick_lowest_batch
from drivepulse.schema import FEATURES, READINGS_SCHEMA
from drivepulse.session import new_work_dir
from drivepulse.sources import tables
from drivepulse.streaming.common import file_stream, run_until_caught_up, table_source

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("serial_number", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("vault_id", T.IntegerType()),
        T.StructField("ingest_batch", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("day_no", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


class ScaledAppender:
    def __init__(self, spark: SparkSession, table: str, bounds):
        self.spark = spark
        self.table = table
        self.bounds = bounds

    def existing(self, days: list[int], before: int) -> DataFrame:
        df = self.existing_all()
        return df.filter(F.col("day_no").isin(days) & (F.col("epoch") < F.lit(int(before))))

    def existing_all(self) -> DataFrame:
        try:
            return self.spark.read.schema(TABLE_SCHEMA).parquet(self.table)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], TABLE_SCHEMA)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        cols = ["serial_number", "date", "vault_id", "ingest_batch", *FEATURES]
        picked = pick_lowest_batch(batch.filter(F.col("date").isNotNull()), ["serial_number", "date"], cols)
        picked = picked.withColumn("day_no", day_number("date")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r["day_no"] for r in picked.select("day_no").distinct().collect()]
            if not days:
                return
            seen = self.existing(days, epoch_id).select("serial_number", "date")
            fresh = picked.join(seen, ["serial_number", "date"], "left_anti")
            scaled = fresh.select(
                "serial_number", "date", "vault_id", "ingest_batch",
                F.array(*scaling.range_scaled_columns(self.bounds)).alias("features"),
                "day_no", F.lit(int(epoch_id)).cast("bigint").alias("epoch"),
            )
            (
                scaled.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day_no", "epoch")
                .parquet(self.table)
            )
        finally:
            picked.unpersist()


def run_scaled_stream(spark: SparkSession, source: str, bounds, table: str, checkpoint: str,
                      name_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scale everything present in ``source`` into ``table``; returns the table."""
    readings = file_stream(spark, source, READINGS_SCHEMA, name_glob, max_files_per_trigger)
    appender = ScaledAppender(spark, table, bounds)
    run_until_caught_up(readings.writeStream.foreachBatch(appender), checkpoint)
    return appender.existing_all()


def scaled_readings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final scaled-readings table after the readings table has streamed in."""
    bounds = scaling.collect_ranges(tables.feature_ranges(spark, tables_dir))
    work = new_work_dir(spark, "scaled-stream")
    folder, name = table_source(spark, tables_dir, "drive_readings")
    out = run_scaled_stream(spark, folder, bounds, f"{work}/table", f"{work}/checkpoint", name)
    return out.select("serial_number", "date", "vault_id", "ingest_batch", "features")
