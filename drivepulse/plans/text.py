"""Word jobs over free-text operator lines, and keyed-pair jobs over course credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivepulse.functions.text import integer_or_zero, normalized_name, words
from drivepulse.sources import tables


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence of every line, one row each."""
    return tables.text_lines(spark, tables_dir).select(F.explode(words("value")).alias("word"))


WORD_TOKENS_SQL = "SELECT unnest(string_split(value, ' ')) AS word FROM text_lines"


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct word (exact comparison)."""
    return word_tokens(spark, tables_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({WORD_TOKENS_SQL}) GROUP BY word"


def tokens_as_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word with the integer it spells, else 0."""
    return word_tokens(spark, tables_dir).distinct().select("word", integer_or_zero("word").alias("value"))


TOKENS_AS_INTEGERS_SQL = f"""
SELECT word, CASE WHEN regexp_full_match(word, '-?[0-9]+') THEN coalesce(TRY_CAST(word AS BIGINT), 0) ELSE 0 END AS value
FROM (SELECT DISTINCT word FROM ({WORD_TOKENS_SQL}))
"""


def credits_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total credits per course name as written."""
    return tables.course_credits(spark, tables_dir).groupBy("name").agg(F.sum("credits").alias("total"))


CREDITS_BY_COURSE_SQL = "SELECT name, sum(credits) AS total FROM course_credits GROUP BY name"


def credits_by_course_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total credits and row count per normalized course name."""
    return (
        tables.course_credits(spark, tables_dir)
        .groupBy(normalized_name("name").alias("name"))
        .agg(F.sum("credits").alias("total"), F.count(F.lit(1)).alias("rows"))
    )


CREDITS_BY_COURSE_NORMALIZED_SQL = r"""
SELECT regexp_replace(regexp_replace(lower(name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name,
       sum(credits) AS total, count(*) AS rows
FROM course_credits GROUP BY 1
"""


def courses_over_two_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course rows worth more than two credits, repeats kept."""
    return tables.course_credits(spark, tables_dir).filter(F.col("credits") > 2).select("name", "credits")


COURSES_OVER_TWO_CREDITS_SQL = "SELECT name, credits FROM course_credits WHERE credits > 2"


def top_course_rows(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` rows with the most credits, numbered by position.

    ``orderBy + limit`` becomes a distributed top-k (each task keeps its own
    best ``n``); only those ``n`` rows are numbered.
    """
    order = F.desc_nulls_last("credits")
    top = tables.course_credits(spark, tables_dir).orderBy(order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(order)).cast("int").alias("position"), "name", "credits"
    )


def first_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first course row by name, then credits ascending with nulls last."""
    return (
        tables.course_credits(spark, tables_dir)
        .orderBy(F.asc("name"), F.asc_nulls_last("credits"))
        .limit(1)
        .select("name", "credits")
    )


FIRST_COURSE_SQL = "SELECT name, credits FROM course_credits ORDER BY name, credits NULLS LAST LIMIT 1"


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` course rows, for a quick look."""
    return tables.course_credits(spark, tables_dir).limit(n).select("name", "credits")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows of the course table."""
    return tables.course_credits(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM course_credits"
