"""Near-duplicate documents by SimHash fingerprints and generalised pigeonhole search.

A fingerprint has a bit set where over half of the document's shingle hashes
have it set.  Two fingerprints link at ``max_bits`` or fewer differing bits;
documents group by the connected components of these links.

To find the links, correlated bits are grouped into partitions and each
partition gets a threshold of its own.  If the thresholds add up to
``max_bits - partitions + 1``, every linked pair is within the threshold of at
least one partition.  Partitions and thresholds are chosen for the fewest
expected candidates by a bounded sample; they change the cost, never the links.

Null and empty texts have the fingerprint zero and link like any other.  A
text shorter than one shingle is one shingle.  Rows without a doc_id link like
any other too; a component of such rows alone has no name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivepulse.llm.components import connected_components
from drivepulse.session import new_work_dir
from drivepulse.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints by which partitions and thresholds are chosen.
PLAN_SAMPLE = 3000
#: Fingerprints of one bucket that are compared in one task; larger buckets are compared block by block.
BLOCK = 1024

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE_PLACES = np.arange(8) * 256


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    data = b" ".join(text.encode("utf-8", "replace").translate(_LOWER).split())
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    extra = max(0, len(gaps) + 1 - shingle_words)
    starts = [0, *(gaps[:extra] + 1).tolist()]
    ends = [*gaps[len(gaps) - extra :].tolist(), len(data)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    places = (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel()
    ones = (np.bincount(places, minlength=2048).reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` with the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, bits bigint")


def group_bits(prints: np.ndarray, parts: int) -> list[np.ndarray]:
    """Cut the 64 bits into equal partitions of bits that go together."""
    bits = ((prints[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0)
    scale = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    together = np.abs(bits.T @ bits / np.outer(scale, scale))
    left, groups = list(range(64)), []
    for i in range(parts):
        group = [max(left, key=lambda b: together[b, left].sum())]
        left.remove(group[0])
        while len(group) < 64 // parts + (i < 64 % parts):
            group.append(max(left, key=lambda b: together[b, group].sum()))
            left.remove(group[-1])
        groups.append(np.sort(np.array(group, np.uint64)))
    return groups


def _expected_pairs(prints: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """Share of pairs within 0, 1, ... ``most`` bits on the group: as seen, and at least as for independent bits."""
    mask = np.bitwise_or.reduce(np.uint64(1) << group)
    part = prints[:1000] & mask
    seen = np.bincount(np.bitwise_count(part[:, None] ^ part).ravel(), minlength=65)[: most + 1].cumsum() - len(part)
    ones = ((prints[:, None] >> group) & np.uint64(1)).mean(axis=0)
    apart = np.zeros(most + 1)
    apart[0] = 1
    for p in 2 * ones * (1 - ones):
        apart[1:] = apart[1:] * (1 - p) + apart[:-1] * p
        apart[0] *= 1 - p
    return np.maximum(seen / max(1, len(part) * (len(part) - 1)), apart.cumsum())


def allot_thresholds(costs: np.ndarray, total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 (partition unused) that add up to ``total`` at the least summed cost."""
    best = {0: (0.0, [])}
    for row in costs:
        further: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, len(row)):
                option = (cost + (row[t] if t >= 0 else 0.0), [*chosen, t])
                further[spent + t] = min(further.get(spent + t, option), option)
        best = further
    return best[total]


def plan_search(prints: np.ndarray, n: int, max_bits: int = MAX_BITS) -> list[tuple[np.ndarray, int]]:
    """Groups of bits with their thresholds, by the least expected keys and candidate pairs for n fingerprints."""
    options = []
    for parts in range(max(1, max_bits // 2), max_bits + 2):
        groups, costs = group_bits(prints, parts), []
        most = min(2, max_bits)
        for group in groups:
            keys = np.cumsum([1, len(group), len(group) * (len(group) - 1) / 2][: most + 1])
            costs.append(20.0 * n * keys + 0.5 * n * n * _expected_pairs(prints, group, most))
        if -parts <= max_bits - parts + 1 <= parts * most:
            cost, chosen = allot_thresholds(np.array(costs), max_bits - parts + 1)
            options.append((cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]))
    return min(options, key=lambda o: o[0])[1]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _keys_of_part(part: int, group: np.ndarray, threshold: int) -> Column:
    own = F.col("bits").bitwiseAND(F.lit(_signed(sum(1 << int(b) for b in group))).cast("bigint"))
    flips = [_signed(sum(1 << int(b) for b in c)) for t in range(1, threshold + 1) for c in combinations(group, t)]

    def entry(key: Column, probe: bool) -> Column:
        return F.struct(F.lit(part).alias("part"), key.alias("key"), F.lit(probe).alias("probe"))

    stored = F.array(entry(own, False))
    if not flips:
        return stored
    return F.concat(stored, F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: entry(own.bitwiseXOR(flip), True)))


def _keys(plan: list[tuple[np.ndarray, int]]) -> Column:
    """Keys under which a fingerprint is stored (probe false) and looked for (probe true)."""
    return F.explode(F.concat(*(_keys_of_part(i, group, threshold) for i, (group, threshold) in enumerate(plan))))


def _near_pairs(rows: list[np.ndarray], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal (part, key, cell); stored rows come first in a run."""
    part, key, cell, probe, bits = rows
    n = len(bits)
    fresh = np.flatnonzero((np.diff(part) != 0) | (np.diff(key) != 0) | (np.diff(cell) != 0)) + 1
    ends = np.repeat(np.append(fresh, n), np.diff(np.concatenate([[0], fresh, [n]])))
    at, step, left, right = np.flatnonzero(~probe), 1, [], []
    while len(at := at[at + step < ends[at]]):
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
        step += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (at, at)


def _link_buckets(max_bits: int):
    """Link each fingerprint of a bucket to the first one it is connected with there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _near_pairs(rows, max_bits)
            root = np.arange(len(rows[-1]))
            while len(a) and (root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
            linked, bits = np.flatnonzero(root != np.arange(len(root))), rows[-1].view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(bits[linked]), pa.array(bits[root[linked]])], names=["a", "b"])

        held = None
        for batch in batches:
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rows[-1] = rows[-1].view(np.uint64)
            if held:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            new = (rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]) | (rows[2] != rows[2][-1])
            cut = len(new) - int(np.argmax(new[::-1])) if new.any() else 0
            if cut:
                yield links([x[:cut] for x in rows])
            held = [x[cut:] for x in rows]
        if held:
            yield links(held)

    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one column bits, without repeats.  Not every close pair is
    listed: within a bucket a connected set is given as a star.
    """
    n = prints.count()
    share = min(1.0, 2.0 * PLAN_SAMPLE / max(n, 1))
    sample = prints.sample(share, seed=5).limit(PLAN_SAMPLE).toPandas()["bits"].to_numpy(np.int64).view(np.uint64)
    if len(sample) < 2:
        sample = np.array([0, 1], np.uint64)
    keys = prints.select("bits", _keys(plan_search(sample, n, max_bits)).alias("at")).select("at.*", "bits")
    large = keys.groupBy("part", "key").count().where(F.col("count") > BLOCK)
    blocks = large.select("part", "key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    own, blocks_of = F.pmod(F.xxhash64("bits"), F.col("blocks")), F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    cells = F.transform(blocks_of, lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    dealt = keys.join(blocks, ["part", "key"], "left").select(
        "part", "key", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(cells)).alias("cell"), "probe", "bits")
    ordered = dealt.repartition("part", "key", "cell").sortWithinPartitions("part", "key", "cell", "probe")
    return ordered.mapInArrow(_link_buckets(max_bits), "a bigint, b bigint")


def _components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``(doc_id, bits, component_id, least)`` of every document, with the least fingerprint of its component."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "fingerprints")
    with_fingerprints(docs, shingle_words).write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(distinct.select("bits"), max_bits))
    rooted = distinct.join(roots, F.col("bits") == F.col("a"), "left").select("bits", "first", F.coalesce("b", "bits").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.min("bits").alias("least")), "root")
    return prints.join(named.select("bits", "component_id", "least"), "bits")


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every document; a component is named by its smallest doc_id."""
    text = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return _components(docs, shingle_words, max_bits).select("doc_id", text.alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates.

    Of a group without any doc_id, the first text with the least fingerprint stays.
    """
    groups = _components(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id")
    named = docs.join(kept.distinct(), "doc_id", "left_semi").select(docs.columns)
    unnamed = docs.where(F.col("doc_id").isNull())
    if unnamed.isEmpty():
        return named

    @F.pandas_udf("bigint")
    def bits_of(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t or "", shingle_words)) for t in texts], dtype="int64")

    least = groups.where("component_id IS NULL AND bits = least").select(F.col("bits").alias("_least")).distinct()
    rows = unnamed.select(bits_of("text").alias("_bits"), F.struct(*docs.columns).alias("_row"))
    first = rows.join(least, F.col("_bits") == F.col("_least"), "left_semi").groupBy("_bits").agg(
        F.min_by("_row", F.struct("_row.text")).alias("_row"))
    return named.unionByName(first.select("_row.*"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents and group near duplicates."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))
