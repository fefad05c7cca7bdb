"""Find benchmark items inside documents: size-partitioned MinHash, then exact containment.

Items are partitioned by their number of five-word shingles into classes of
powers of two.  For a class of width u every document is cut into blocks of u
shingles, so a short item meets blocks of its own size however long the
document is.  An item is a candidate where one of its minima is the minimum of
a block.  A candidate counts if the document's shingles hold at least
``min_containment`` of the item's distinct shingles.

An item of fewer than five words has one shingle, its whole word sequence, and
is found wherever a document has these words in a row.  An item of one common word
matches most documents, so such short items are reported but remove no document.

Null and empty texts match nothing; repeated items are reported each; an empty
table on either side gives no rows.  Rows without a doc_id are searched too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivepulse.llm.hashing import shingle_hashes, word_hashes
from drivepulse.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MINIMA = 32
#: Items that one pass over the documents searches for; more items take more passes.
ITEMS_PER_PASS = 20_000
MATCH_SCHEMA = "doc_id bigint, item_id bigint, containment double, item_shingles int"

_rng = np.random.default_rng(11)
_FLIPS = _rng.integers(0, 1 << 63, (MINIMA, 1), dtype=np.uint64)
_FACTORS = _rng.integers(0, 1 << 63, (MINIMA, 1), dtype=np.uint64) | np.uint64(1)
_SLOT_SHIFT = np.uint64(64 - 20)


class ItemIndex:
    """Minima of a bounded set of items by size class, with the items' exact shingles."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.shingles = [], []
        classes, short = defaultdict(list), defaultdict(list)
        for item_id, text in items:
            words = len(word_hashes(text or ""))
            if 0 < words < SHINGLE_WORDS:
                short[words].append((int(shingle_hashes(text, words)[0]), item_id))
            elif words:
                shingles = np.unique(shingle_hashes(text, SHINGLE_WORDS))
                width = 1 << (len(shingles) - 1).bit_length()
                minima = ((shingles ^ _FLIPS) * _FACTORS).min(axis=1)
                classes[width].append((minima, np.full(MINIMA, len(self.ids))))
                self.ids.append(item_id)
                self.shingles.append(shingles)
        #: Hashes and ids of the items of each number of words below SHINGLE_WORDS.
        self.short = {n: (np.array([h for h, _ in found], np.uint64), [i for _, i in found]) for n, found in short.items()}
        self.classes = []
        for width, entries in sorted(classes.items()):
            minima, owners = (np.concatenate(x) for x in zip(*entries))
            order = np.argsort(minima, kind="stable")
            slots = np.zeros(1 << 20, bool)
            slots[minima >> _SLOT_SHIFT] = True
            self.classes.append((width, minima[order], owners[order], slots))

    def candidates(self, shingles: np.ndarray) -> set[int]:
        found: set[int] = set()
        blocks, width = (shingles ^ _FLIPS) * _FACTORS, 1
        for wide, minima, owners, slots in self.classes:
            blocks = np.minimum.reduceat(blocks, np.arange(0, blocks.shape[1], wide // width), axis=1)
            width = wide
            likely = blocks[slots[blocks >> _SLOT_SHIFT]]
            first, last = np.searchsorted(minima, likely, "left"), np.searchsorted(minima, likely, "right")
            for a, b in zip(first[first < last], last[first < last]):
                found.update(owners[a:b].tolist())
        return found

    def matches(self, text: str, min_containment: float) -> list[tuple[int, float, int]]:
        shingles = shingle_hashes(text, SHINGLE_WORDS)
        out = []
        for i in sorted(self.candidates(shingles)) if len(shingles) else ():
            share = float(np.isin(self.shingles[i], shingles).mean())
            if share >= min_containment:
                out.append((self.ids[i], share, len(self.shingles[i])))
        for words, (hashes, ids) in self.short.items():
            out += [(ids[i], 1.0, 1) for i in np.flatnonzero(np.isin(hashes, shingle_hashes(text, words)))]
        return out


def find_items(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT, min_words: int = 1) -> DataFrame:
    """One row for each document and item of at least ``min_words`` words whose shingles the document holds."""
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = None
    for i in range(passes):
        rows = items.where(part == i).select("item_id", "text").collect()
        index = ItemIndex([(r["item_id"], r["text"]) for r in rows if len(word_hashes(r["text"] or "")) >= min_words])

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc_id.as_py(), *match)
                    for doc_id, text in zip(batch.column(0), batch.column(1))
                    for match in index.matches(text.as_py() or "", min_containment)
                ]
                kinds = {"doc_id": pa.int64(), "item_id": pa.int64(), "containment": pa.float64(), "item_shingles": pa.int32()}
                columns = zip(*rows) if rows else [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

        matches = docs.select("doc_id", "text").mapInArrow(search, MATCH_SCHEMA)
        found = matches if found is None else found.unionByName(matches)
    return found


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item of a shingle or more; each row is judged by its own text, with or without a doc_id."""
    row_key = F.xxhash64("doc_id", "text")
    found = find_items(docs.select(row_key.alias("doc_id"), "text"), items, min_words=SHINGLE_WORDS).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, row_key == F.col("_found"), "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they hold."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
