"""Word sequences that stand together more often than their parts would by chance, per language.

Each task cuts its texts into shards, one FM-index each: the Burrows-Wheeler
transform of a text of word ids.  All phrases are intervals of the index, and are
extended together, a word at a time and both ways: a backward step puts a word to
the left of a phrase, and the interval so reached lies within that of the phrase
that it extends to the right.  A longer phrase is counted only where both were
frequent in the whole corpus, since it can't be frequent otherwise.  The counts of
all shards are summed in many small parts, dealt by a hash of the phrase.  No phrase is longer than ``MOST_WORDS``, so rows of an index
are ordered by that many words only.

What was frequent goes to the tasks as a bit map of hashes.  Its size has a fixed
bound; more phrases than it can tell apart let more rows through, and the exact sum
decides.

A null text counts as empty and a null language as ``und``.  Equal rows count one by
one.  Texts of any length are taken whole.  An empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivepulse.session import new_work_dir
from drivepulse.sources.tables import read_table

MOST_WORDS = 3
LEAST_COUNT = 10
#: A phrase goes when a longer one holds it in at least this share of its places.
ABSORBED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"

#: Word ids of one shard; a longer document makes a longer shard.
SHARD_WORDS = 1_000_000
#: Counts are summed in parts of all phrases, one for each so many words of the corpus.
PART_WORDS = 1_000_000
_MOST_FILTER_BITS = 27
_BOUNDARY = b"."
# Many words, phrases or counts travel as one value, so that Spark handles few large values instead of many small ones.
_INDEX_DDL = "lang string, vocabulary string, before binary, words bigint"
_INDEX = pa.schema([("lang", pa.string()), ("vocabulary", pa.string()), ("before", pa.binary()), ("words", pa.int64())])
_PACKED_DDL = "lang string, part int, phrases string, counts binary"
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def _text_bytes() -> bytes:
    """Lower-cases A-Z and turns the marks that end a piece of text into line feeds."""
    table = bytearray(range(256))
    table[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
    for mark in b".,;:!?\n\x0b\x0c\r":
        table[mark] = ord("\n")
    return bytes(table)


_TEXT_BYTES = _text_bytes()


def _stable_order(symbols: np.ndarray) -> np.ndarray:
    """Places in the order of their symbols, equal ones as they stand."""
    keys = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    keys.sort()
    return keys & 0xFFFFFFFF


class Shard:
    """Texts of one language as word ids; 0 stands between pieces."""

    def __init__(self):
        self.ids: dict[bytes, int] = defaultdict(count().__next__)
        self.parts = [np.array([self.ids[_BOUNDARY]], np.int32)]
        self.size = 0

    def add(self, text: bytes) -> None:
        words = text.translate(_TEXT_BYTES).replace(b"\n", b" . ").split()
        words.append(_BOUNDARY)
        self.parts.append(np.fromiter(map(self.ids.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def index(self) -> tuple[str, np.ndarray]:
        """Vocabulary by id, a space between words, and for each place, ordered by the words from there on, the word before it."""
        text = np.concatenate(self.parts)
        text = text[(text != 0) | (np.roll(text, 1) != 0)]
        order = np.arange(len(text))
        for ahead in range(MOST_WORDS - 1, -1, -1):
            order = order[_stable_order(np.roll(text, -ahead)[order])]
        return b" ".join(self.ids).decode(), np.roll(text, 1)[order]


def phrases(before: np.ndarray, size: int, frequent: Callable[[list[np.ndarray]], np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Word ids and counts of the phrases of ``size`` words in an index.

    ``frequent`` tells which phrases, given as one array of ids for each word, may be part of a longer one.
    """
    source = _stable_order(before)
    first = before[source]
    starts = np.flatnonzero(np.diff(first, prepend=-1))
    interval = np.cumsum(np.diff(first, prepend=first[:1]) != 0, dtype=np.int32)
    words = [first[starts]]
    alive = words[0] != 0
    for _ in range(size - 1):
        alive &= frequent(words)
        right_part = interval[source]
        new = (np.diff(first, prepend=-1) != 0) | (np.diff(right_part, prepend=-1) != 0)
        starts = np.flatnonzero(new)
        inner, outer = right_part[starts], interval[starts]
        words = [first[starts], *(w[inner] for w in words)]
        alive, interval = alive[inner] & alive[outer], np.cumsum(new, dtype=np.int32) - 1
    return [w[alive] for w in words], np.diff(starts, append=len(before))[alive]


def _build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shards: dict[str, Shard] = defaultdict(Shard)

    def finished(lang: str) -> pa.RecordBatch:
        vocabulary, before = shards.pop(lang).index()
        row = [[lang], [vocabulary], [before.tobytes()], [np.count_nonzero(before)]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, _INDEX)], schema=_INDEX)

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            shards[lang].add(text.as_py())
            if shards[lang].size >= SHARD_WORDS:
                yield finished(lang)
    for lang in list(shards):
        yield finished(lang)


def _joined_hashes(start: np.uint64, vocabulary: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase, from the hashes of its words."""
    key = np.full(len(words[0]), start)
    for ids in words:
        key = key << np.uint64(7) ^ key >> np.uint64(57) ^ vocabulary[ids]
    return key


class FrequentPhrases:
    """A bit map of the hashes of frequent phrases; it may take others for frequent, but misses none."""

    def __init__(self, found: DataFrame):
        self.bits = min(_MOST_FILTER_BITS, max(10, (32 * found.count()).bit_length()))
        key = F.aggregate(F.split("phrase", " "), F.xxhash64("lang"), lambda key, word: self._joined(key, F.xxhash64(word)))
        slot = F.shiftrightunsigned(key, 64 - self.bits)
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int"))
        cells = found.select(F.floor(slot / 64).alias("cell"), bit.alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.cells = np.zeros(1 << (self.bits - 6), np.int64)
        self.cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy()

    @staticmethod
    def _joined(key: Column, word: Column) -> Column:
        return F.shiftleft(key, 7).bitwiseXOR(F.shiftrightunsigned(key, 57)).bitwiseXOR(word)

    def test(self, lang: str, vocabulary: np.ndarray) -> Callable[[list[np.ndarray]], np.ndarray]:
        """The test for one shard, whose words have the hashes ``vocabulary``."""
        start = np.uint64(xxhash.xxh64_intdigest(lang, 42))

        def frequent(words: list[np.ndarray]) -> np.ndarray:
            slot = (_joined_hashes(start, vocabulary, words) >> np.uint64(64 - self.bits)).astype(np.int64)
            return (self.cells[slot >> 6] >> (slot & 63) & 1).astype(bool)

        return frequent


def _phrase_counter(size: int, shorter: list[FrequentPhrases], parts: int) -> Callable:
    """Counts the phrases of each index, packed in one row for each part of all phrases."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lang, held = batch["lang"][i].as_py(), batch["vocabulary"][i].as_py().split(" ")
                vocabulary = pa.array(held)
                hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in held), np.uint64, len(held))
                tests = [f.test(lang, hashes) for f in shorter]
                before = np.frombuffer(batch["before"][i].as_buffer(), np.int32)
                words, counts = phrases(before, size, lambda words: tests[len(words) - 1](words))
                part = (_joined_hashes(np.uint64(0), hashes, words) % np.uint64(parts)).astype(np.int64)
                order = _stable_order(part)
                texts = pc.binary_join_element_wise(*(vocabulary.take(pa.array(w[order])) for w in words), " ")
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                used = np.flatnonzero(np.diff(ends))
                counts = counts[order].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends[np.append(used, parts)], pa.int32()), texts)
                columns = [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pc.binary_join(lists, "\n"),
                           pa.array([counts[ends[p] : ends[p + 1]].tobytes() for p in used], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "part", "phrases", "counts"])

    return count_phrases


def _sum_counts(least_count: int) -> Callable:
    def sum_counts(rows: pa.Table) -> pa.Table:
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.int32) for c in rows["counts"]]).astype(np.int64)
        flat = pa.table({"phrase": pc.list_flatten(pc.split_pattern(rows["phrases"], "\n")), "n": counts})
        total = flat.group_by("phrase").aggregate([("n", "sum")])
        total = total.filter(pc.greater_equal(total["n_sum"], least_count))
        return pa.table([pa.array([rows["lang"][0].as_py()] * len(total), pa.string()), total["phrase"], total["n_sum"]], schema=_COUNTS)

    return sum_counts


def count_frequent_phrases(docs: DataFrame, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``MOST_WORDS`` words that occur ``least_count`` times: ``(lang, phrase, n)``; and all words by language."""
    work, read = new_work_dir(docs.sparkSession, "phrases"), docs.sparkSession.read
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(_build_indexes, _INDEX_DDL).write.parquet(f"{work}/indexes")
    indexes = read.parquet(f"{work}/indexes")
    totals = indexes.groupBy("lang").agg(F.sum("words").alias("n"))
    parts = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // PART_WORDS
    shorter: list[FrequentPhrases] = []
    found = []
    for size in range(1, MOST_WORDS + 1):
        packed = indexes.mapInArrow(_phrase_counter(size, shorter, parts), _PACKED_DDL)
        frequent = packed.groupBy("lang", "part").applyInArrow(_sum_counts(least_count), "lang string, phrase string, n bigint")
        frequent.write.parquet(f"{work}/words={size}")
        found.append(read.schema("lang string, phrase string, n bigint").parquet(f"{work}/words={size}"))
        if size < MOST_WORDS:
            shorter.append(FrequentPhrases(found[-1]))
    return reduce(DataFrame.unionByName, found), totals


def _cut_scores(counts: DataFrame, longest: DataFrame) -> DataFrame:
    """``(lang, phrase, a, cut)`` with the lowest-scoring cut of each phrase; the first of equal ones."""
    words = F.split("phrase", " ")
    cuts = longest.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    parts = cuts.select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first_part"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("rest"),
    )
    left = counts.select("lang", F.col("phrase").alias("first_part"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Decimals of 38 digits hold these products exactly for counts of up to 10^16.
    score = F.expr("cast(a as decimal(19)) * cast(a as decimal(19)) * 1000000 div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = parts.join(left, ["lang", "first_part"]).join(right, ["lang", "rest"]).withColumn("score", score)
    return scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))


def _absorbed(longest: DataFrame) -> DataFrame:
    """``(lang, phrase, longer)``: phrases inside longer ones, with the count of the most frequent of these."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size(words) - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda at: F.array_join(F.slice(words, at, size), " ")),
    ))
    rows = longest.where(F.size(words) > 2).select("lang", F.explode(inner).alias("phrase"), "n")
    return rows.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def mine_collocations(docs: DataFrame, least_count: int = LEAST_COUNT, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``most`` best phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r``
    times; its score is ``10^6 a^2 / (l r)``, rounded down, at its weakest cut.
    ``n`` counts all words of the language.
    """
    counts, totals = count_frequent_phrases(docs, least_count)
    longest = counts.where(F.contains("phrase", F.lit(" ")))
    scored = _cut_scores(counts, longest).join(_absorbed(longest), ["lang", "phrase"], "left")
    own = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a")))
    rows = own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # First the best of each part of a language, so that no task ranks all its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    top = rows.withColumn("rank", first).where(F.col("rank") <= most).withColumn("rank", rank).where(F.col("rank") <= most)
    return top.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of two and three words in all documents."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
