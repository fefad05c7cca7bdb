"""Reproducible global shuffle into shards by a keyed permutation of row numbers.

Rows are numbered by ascending doc_id.  A Feistel network permutes the
numbers 0..n-1, so shard and slot of any row follow from its number, the row
count and the seed alone, and the row behind a slot can be computed back.

A null text counts as empty; rows with a null or repeated doc_id get numbers
of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivepulse.llm.hashing import mix
from drivepulse.llm.ordering import bucket_of, bucket_starts
from drivepulse.sources.tables import read_table

SHARDS = 8
SEED = 2024
_ROUNDS = 6


def _half_bits(n: int) -> int:
    return max(1, -(-max(n - 1, 1).bit_length() // 2))


def _network(x: np.ndarray, half: int, seed: int, rounds: range) -> np.ndarray:
    """One pass over the power-of-four domain that holds the row numbers."""
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = x >> shift, x & mask
    for r in rounds:
        key = np.uint64((seed * 0x9E3779B9 + r * 0x85EBCA6B) & 0xFFFFFFFFFFFFFFFF)
        if rounds.step > 0:
            left, right = right, left ^ (mix(right ^ (key << np.uint64(1))) & mask)
        else:
            left, right = right ^ (mix(left ^ (key << np.uint64(1))) & mask), left
    return (left << shift) | right


def _walk(rows: np.ndarray, n: int, seed: int, rounds: range) -> np.ndarray:
    """Apply the network until every number falls below n again."""
    out = _network(rows.astype(np.uint64), _half_bits(n), seed, rounds)
    outside = np.flatnonzero(out >= n)
    while len(outside):
        out[outside] = _network(out[outside], _half_bits(n), seed, rounds)
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def permute(rows: np.ndarray, n: int, seed: int = SEED) -> np.ndarray:
    """New positions of the row numbers; a bijection of 0..n-1."""
    return _walk(rows, n, seed, range(_ROUNDS))


def restore(positions: np.ndarray, n: int, seed: int = SEED) -> np.ndarray:
    """Row numbers that ``permute`` put at the positions."""
    return _walk(positions, n, seed, range(_ROUNDS - 1, -1, -1))


def number_rows(df: DataFrame, key: str, ties: list[str]) -> tuple[DataFrame, int]:
    """Add ``row_number`` from 0 by ascending key, nulls first, and return the row count."""
    starts = bucket_starts(df, key)
    placed = df.withColumn("_bucket", bucket_of(key, starts))
    sizes = dict(df.select(bucket_of(key, starts).alias("b")).groupBy("b").count().collect())
    before = np.concatenate([[0], np.cumsum([sizes.get(b, 0) for b in range(max(1, len(starts)))])])

    @F.pandas_udf("bigint")
    def whole(bucket: pd.Series, within: pd.Series) -> pd.Series:
        return pd.Series(before[bucket.to_numpy()] + within.to_numpy() - 1)

    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key, *ties))
    return placed.withColumn("row_number", whole("_bucket", within)).drop("_bucket"), int(before[-1])


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Shard and slot of every document; shard sizes differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    numbered, n = number_rows(facts, "doc_id", ["size", "text_crc32"])

    @F.pandas_udf("bigint")
    def position(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), n, seed))

    placed = numbered.withColumn("position", position("row_number"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        F.pmod("position", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("position") / shards).cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into eight shards in a reproducible random order."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
