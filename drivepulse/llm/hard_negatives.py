"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

An anchor's positives are the rows of its own label with the highest inner
products.  For each positive the negatives are the highest-scoring rows of other
labels within a band of shares of the positive's score, so that they are hard but
not likely to be mislabelled positives.

Both searches use Fagin's threshold algorithm.  Every task sorts a block of rows
once per dimension.  For an anchor the lists are read in step, from the high end
where the anchor's component is positive and from the low end where it is
negative; each row met is scored in full.  The next unread values bound the score
of all rows not met yet, and a search ends when this bound falls strictly below
the last place of each of its windows.  The blocks' winners are merged by Spark.

Vectors are compared as whole numbers, ``floor(scale * x)``, so scores are exact as
long as they fit 64 bits.  Equal scores are ordered by ``vec_id``.  Rows without id,
label or vector, or with a null or non-finite component, take no part.  The
shorter of two vectors counts as continued by zeros.  Rows that share the anchor's
``vec_id`` are not its partners; otherwise repeated rows count one by one, and a
repeated anchor has its results once for each row.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Negatives score from 30 % to 90 % of the positive.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Vector components in the block of rows that a task sorts, and in the anchors of one pass over the table.
BLOCK_VALUES = 4_000_000
PASS_VALUES = 4_000_000
_FIRST_DEPTH = 16

_FOUND = pa.schema([
    ("anchor", pa.int32()), ("window", pa.int32()), ("anchor_id", pa.int64()), ("positive_id", pa.int64()),
    ("positive_score", pa.int64()), ("row_id", pa.int64()), ("score", pa.int64()),
])
_FOUND_DDL = ("anchor int, window int, anchor_id bigint, positive_id bigint, positive_score bigint, "
              "row_id bigint, score bigint")


@dataclass
class Anchor:
    """An anchor, and the score windows that its search fills: ``(positive_id, positive_score, least, most)``."""

    number: int
    vec_id: int
    label: int
    vector: np.ndarray
    windows: list[tuple[int | None, int | None, int, int]]


def whole_vectors(column: pa.Array, scale: int, dims: int) -> np.ndarray:
    """A list column as a matrix of whole numbers with ``dims`` columns."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), dims), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


class SortedLists:
    """A block of rows with one sorted candidate list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def reads(self, vector: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows first met at each depth, and the highest score that any row not met yet may have."""
        used, rows = np.flatnonzero(vector), len(self.ids)
        met, depth = np.zeros(rows, bool), 0
        upward = vector[used] < 0
        while len(used):
            reached = min(rows, max(_FIRST_DEPTH, 2 * depth))
            lists = [self.order[d, depth:reached] if up else self.order[d, rows - reached : rows - depth]
                     for d, up in zip(used, upward)]
            fresh = np.zeros(rows, bool)
            fresh[np.concatenate(lists)] = True
            fresh &= ~met
            met |= fresh
            depth = reached
            if depth == rows or met.all():
                break
            unread = self.values[used, np.where(upward, depth, rows - 1 - depth)]
            yield np.flatnonzero(fresh), int(vector[used] @ unread)
        yield np.flatnonzero(fresh if len(used) else ~met), -np.inf

    def search(self, anchor: Anchor, same_label: bool, count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The first ``count`` rows of each window: ``(window, ids, scores)``."""
        partner = (self.labels == anchor.label) == same_label
        partner &= self.ids != anchor.vec_id
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for rows, bound in self.reads(anchor.vector):
            rows = rows[partner[rows]]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, self.vectors[rows] @ anchor.vector])
            if all(bound < self._last_place(scores, count, least, most) for _, _, least, most in anchor.windows):
                break
        for i, (_, _, least, most) in enumerate(anchor.windows):
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            first = inside[np.lexsort((ids[inside], -scores[inside]))[:count]]
            yield i, ids[first], scores[first]

    @staticmethod
    def _last_place(scores: np.ndarray, count: int, least: int, most: int) -> int:
        """A row that scores less than this can't enter the window's first ``count`` rows."""
        inside = scores[(scores >= least) & (scores <= most)]
        return least if len(inside) < count else int(np.partition(inside, -count)[-count])


def _searcher(anchors: list[Anchor], same_label: bool, count: int, scale: int, dims: int) -> Callable:
    block_rows = max(1, BLOCK_VALUES // dims)

    def found(rows: pa.Table) -> pa.RecordBatch:
        lists = SortedLists(*(rows.column(c).to_numpy().astype(np.int64) for c in ("vec_id", "label")),
                            whole_vectors(rows.column("embedding").combine_chunks(), scale, dims))
        parts = [
            (a, i, ids, scores) for a in anchors for i, ids, scores in lists.search(a, same_label, count) if len(ids)
        ]
        sizes = [len(ids) for _, _, ids, _ in parts]
        facts = [(a.number, i, a.vec_id, *a.windows[i][:2]) for a, i, _, _ in parts]
        columns = [np.repeat(np.array(c, dtype=object), sizes).tolist() for c in zip(*facts)] or [[]] * 5
        columns += [np.concatenate([p[k] for p in parts]) if parts else [] for k in (2, 3)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                held.append(batch.slice(start, block_rows))
                rows += held[-1].num_rows
                if rows >= block_rows:
                    yield found(pa.Table.from_batches(held))
                    held, rows = [], 0
        if rows:
            yield found(pa.Table.from_batches(held))

    return search


def _first_rows(rows: DataFrame, anchors: list[Anchor], same_label: bool, count: int, scale: int, dims: int) -> DataFrame:
    """The first ``count`` rows of each anchor's windows over the whole table, with their rank."""
    found = rows.mapInArrow(_searcher(anchors, same_label, count, scale, dims), _FOUND_DDL)
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def _band(score: int) -> tuple[int, int]:
    """Lowest and highest score of the negatives for a positive's score."""
    return -(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        scale: int = SCALE) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the anchors in ``vectors``.

    ``vectors`` holds vec_id, label and embedding.  Anchors are taken to the tasks
    in passes of a bounded size, so more anchors cost more passes over the table.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding").where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    facts = rows.agg(F.max(F.size("embedding")).alias("dims"), F.count_if(is_anchor).alias("anchors")).first()
    dims = max(1, facts["dims"] or 1)
    passes = max(1, -(-facts["anchors"] * dims // PASS_VALUES))
    results = []
    for i in range(passes):
        chosen = rows.where(is_anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i)).toArrow()
        matrix = whole_vectors(chosen.column("embedding").combine_chunks(), scale, dims)
        lowest, highest = np.iinfo(np.int64).min, np.iinfo(np.int64).max
        anchors = [
            Anchor(n, vec_id, label, matrix[n], [(None, None, lowest, highest)])
            for n, (vec_id, label) in enumerate(zip(chosen["vec_id"].to_pylist(), chosen["label"].to_pylist()))
        ]
        windows: dict[int, list] = {}
        for r in sorted(_first_rows(rows, anchors, True, positives, scale, dims).collect(), key=lambda r: r["rank"]):
            least, most = _band(r["score"])
            if least <= most:
                windows.setdefault(r["anchor"], []).append((r["row_id"], r["score"], least, most))
        anchors = [replace(a, windows=windows[a.number]) for a in anchors if a.number in windows]
        results.append(_first_rows(rows, anchors, False, negatives, scale, dims))
    return reduce(DataFrame.unionByName, results).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
