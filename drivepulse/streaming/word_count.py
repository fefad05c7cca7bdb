"""Running word count over text lines arriving as files.

The count table is a complete-mode aggregation (state kept by Spark per
word); after every trigger the whole table is published as a new version,
so readers always see one complete table and a restart from the
checkpoint continues the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivepulse.functions.text import words
from drivepulse.schema import TEXT_SCHEMA
from drivepulse.session import new_work_dir
from drivepulse.sources.versions import VersionStore
from drivepulse.streaming.common import file_stream, run_until_caught_up, table_source


def run_word_count_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          name_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    lines = file_stream(spark, source, TEXT_SCHEMA, name_glob, max_files_per_trigger)
    counts = lines.select(F.explode(words("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    store = VersionStore(spark, out_dir)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        store.save(epoch_id, batch)

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    latest = store.latest()
    if latest is None:
        return spark.createDataFrame([], "word string, count bigint")
    return latest[1].select("word", "count")


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running word count after the text lines table has streamed in."""
    work = new_work_dir(spark, "word-count-stream")
    folder, name = table_source(spark, tables_dir, "text_lines")
    return run_word_count_stream(spark, folder, f"{work}/counts", f"{work}/checkpoint", name)
