"""Work on rows in the order of a key without one task seeing them all.

The key range is cut into buckets of consecutive keys.  Only the first key of
each bucket (one number per few thousand rows) reaches Spark's driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 4096


def bucket_starts(df: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> list[int]:
    """The smallest key of each bucket, ascending; null keys belong to the first bucket."""
    keys = df.select(key).where(F.col(key).isNotNull())
    buckets = max(1, -(-keys.count() // rows_per_bucket))
    firsts = keys.repartitionByRange(buckets, key).groupBy(F.spark_partition_id()).agg(F.min(key).alias("first"))
    return sorted(r["first"] for r in firsts.collect())


def bucket_of(key: str, starts: list[int]) -> Column:
    """Number of the bucket that holds the key."""
    bounds = np.array(starts[1:], np.int64)

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64), side="right").astype(np.int32))

    return find(F.coalesce(F.col(key), F.lit(np.iinfo(np.int64).min)))
