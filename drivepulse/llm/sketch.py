"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch holds the k smallest distinct hashes of a text's five-word shingles.
Sketches of parts merge into the sketch of the whole, and two sketches
estimate resemblance, containment and the number of distinct shingles.

A null text counts as empty.  A text with fewer than five words has one
shingle; a text without words has an empty sketch, which equals only other
empty sketches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivepulse.llm.hashing import shingle_hashes
from drivepulse.llm.ordering import bucket_of, bucket_starts
from drivepulse.sources.tables import read_table

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: str, k: int = SKETCH_SIZE) -> np.ndarray:
    return np.unique(shingle_hashes(text, SHINGLE_WORDS))[:k]


def merge(sketches: Iterable[np.ndarray], k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of the union of the sketched sets."""
    return np.unique(np.concatenate([np.empty(0, np.uint64), *sketches]))[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated shared part of the union of both shingle sets, 0 to 1."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = merge([a, b], k)
    return float((np.isin(union, a, assume_unique=True) & np.isin(union, b, assume_unique=True)).mean())


def distinct_shingles(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated size of the sketched set; exact below k."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**64 / float(a[k - 1])


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated part of a's shingles that b holds too, 0 to 1."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, k) * distinct_shingles(merge([a, b], k), k)
    return min(1.0, shared / distinct_shingles(a, k))


def to_string(a: np.ndarray) -> str:
    return base64.b64encode(a.astype("<u8").tobytes()).decode()


def from_string(value: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(value), "<u8")


def splice(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


EDITED_SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def _compare(doc_id: int, text: str, own: np.ndarray, following: str, next_sketch: np.ndarray) -> tuple:
    edited = splice(text, following)
    edited_sketch = sketch(edited)
    return (
        doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
        to_string(own), to_string(edited_sketch),
        resemblance(own, edited_sketch), resemblance(own, next_sketch),
    )


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the one after it; the last row of a bucket only serves the row before it."""
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ])
    held = None
    for batch in batches:
        rows = []
        for bucket, doc_id, text, borrowed in zip(*(batch.column(i) for i in range(4))):
            bucket, doc_id, text = bucket.as_py(), doc_id.as_py(), text.as_py() or ""
            if held and held[0] == bucket:
                own = sketch(text)
                rows.append(_compare(held[1], held[2], held[3], text, own))
            elif not borrowed.as_py():
                own = sketch(text)
            held = None if borrowed.as_py() else (bucket, doc_id, text, own)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 7, schema)], schema=schema)


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited text and the next document's text, in doc_id order.

    Rows without a doc_id come first, ordered by their text.  The document
    after the last one is the first.  Texts are dealt once, by
    buckets of consecutive ids; the first text of each bucket also goes to
    the bucket before it.
    """
    starts = bucket_starts(docs, "doc_id")
    unnamed = not docs.select("doc_id").where(F.col("doc_id").isNull()).isEmpty()
    if not starts and unnamed:
        starts = [0]
    if not starts:
        return docs.sparkSession.createDataFrame([], EDITED_SCHEMA)
    bucket = F.col("bucket")
    placed = docs.select("doc_id", "text").withColumn("bucket", bucket_of("doc_id", starts))
    before = F.struct(F.pmod(bucket - 1, F.lit(len(starts))).alias("bucket"), F.lit(True).alias("borrowed"))
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("borrowed"))
    first = F.col("doc_id").isin(starts) if len(starts) < 64 else F.col("doc_id") == F.element_at(F.lit(starts), bucket + 1)
    if unnamed:
        first = F.when(bucket == 0, F.col("doc_id").isNull()).otherwise(first)
    dealt = placed.select("doc_id", "text", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))).alias("to"))
    ordered = dealt.select("to.bucket", "doc_id", "text", "to.borrowed").repartition(max(1, len(starts)), "bucket")
    return ordered.sortWithinPartitions("bucket", "borrowed", "doc_id", "text").mapInArrow(_compare_in_order, EDITED_SCHEMA)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they hold up when half the text is exchanged."""
    return edit_likeness(read_table(spark, tables_dir, "documents"))
