"""Remove lines that many sites share, keeping each of them in one document.

For every line the distinct sites are counted by a HyperLogLog sketch, which
merges across partitions in the aggregation.  Where the estimate is near the
threshold the sites are counted exactly.  A line found on ``min_sites`` or
more sites is boilerplate: it stays in the document with the smallest doc_id
and goes from all others.

Lines are compared without outer white space; blank lines always stay.  A
document without a source counts as a site of its own name, the empty string.
Null texts stay null.  Rows without a doc_id count for the spread of a line
and keep their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivepulse.sources.tables import read_table

MIN_SITES = 3
#: Sketches of 2^10 registers have a standard error of about 3 %.
SKETCH_BITS = 10
NEAR = 0.15
_WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_stripped(line))


def _lines(docs: DataFrame) -> DataFrame:
    line = F.explode(F.split("text", "\n")).alias("line")
    lines = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), line).where(_stripped(F.col("line")) != "")
    return lines.select("doc_id", "site", _line_key(F.col("line")).alias("line"))


def shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``(line, keeper)``: keys of lines on at least ``min_sites`` sites, and the document that keeps each."""
    lines = _lines(docs)
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("doc_id").alias("keeper"))
    likely = spread.where(F.col("sites") >= min_sites * (1 - NEAR))
    near = likely.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("exact"))
    return likely.join(exact, "line", "left").where(F.coalesce("exact", "sites") >= min_sites).select("line", "keeper")


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The documents with shared lines removed and ``n_chars`` brought up to date."""
    found = _lines(docs).select("doc_id", "line").join(shared_lines(docs, min_sites), "line").where("doc_id <> keeper")
    marks = found.groupBy("doc_id").agg(F.collect_set("line").alias("_shared"))
    kept = F.filter(F.split("text", "\n"), lambda line: (_stripped(line) == "") | ~F.array_contains("_shared", _line_key(line)))
    text = F.when(F.col("_shared").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    changed = docs.join(marks, "doc_id", "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col("_shared").isNull(), F.col("n_chars")).otherwise(length))
    return changed.select(docs.columns)


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that several sites share."""
    return remove_shared_lines(read_table(spark, tables_dir, "documents"))
