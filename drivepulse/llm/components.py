"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivepulse.session import new_work_dir


def _stored(links: DataFrame) -> DataFrame:
    path = new_work_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` for every node a that is not the smallest of its component b.

    ``links`` has columns a and b.  Each round links the larger neighbours of
    a node to its smallest one, then the smaller ones, until only stars are
    left; the number of rounds grows with the logarithm of the longest path.
    Every round is written to the shared work folder, so lost executors cost
    one round at most.
    """
    links = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _stored(large.distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = _stored(small.where("a <> b").distinct())
        before, now = now, _state(links)
    return links
