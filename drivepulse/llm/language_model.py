"""Quality filter: interpolated modified Kneser-Ney model of trusted text.

The model predicts each character from the ones before it.  It is estimated
from n-gram counts of trusted documents by aggregations and joins, and stored
as weights of each n-gram, so that the log probability of a text is the
sum of the weights of all n-grams in it.  The weights are dealt into shards of
bounded size; every shard is matched with all documents and the partial sums
add up to each document's perplexity.  Repeated rows and rows without a doc_id
are judged like any other.

A document passes if its perplexity is at most a high quantile of the trusted
documents of its language; a language without trusted documents takes the
quantile over all trusted ones.  Texts are padded by line breaks.  Null and
empty texts have perplexity 1 and fail, as they hold nothing to learn from.
Without any trusted document nothing can be judged and everything passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivepulse.session import new_work_dir
from drivepulse.sources.tables import read_table

ORDER = 4
#: N-gram weights that one pass over the documents holds.
SHARD_WEIGHTS = 1_000_000
#: Characters that a task counts at once.
COUNTED_CHARS = 1_000_000
#: Ids of trusted documents that go to the tasks at once; more ids take more passes over the documents.
IDS_PER_PASS = 1_000_000
HIGH_QUANTILE = 0.998
#: Characters of typical perplexity that every text is taken to have besides its own, as short texts vary much.
TYPICAL_CHARS = 200
#: Trusted texts are known to the model, so unseen good ones score a little higher.
TOLERANCE = 1.04

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_START = "\n" * (ORDER - 1)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)


def _gram_keys(codes: np.ndarray, size: int) -> np.ndarray:
    """One key for each run of ``size`` characters."""
    keys = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for i in range(size):
        keys = keys * _RADIX + codes[i : len(codes) - size + 1 + i] + np.uint64(1)
    return keys


def _end_to_end(texts: Iterator[str | None]) -> Iterator[str]:
    """Padded texts in strings of some ``COUNTED_CHARS`` characters; only a text may make one longer."""
    held, size = [""], 0
    for text in filter(None, texts):
        held.append(text)
        size += len(text)
        if size >= COUNTED_CHARS:
            yield _START.join([*held, ""])
            held, size = [""], 0
    if size:
        yield _START.join([*held, ""])


def count_grams(docs: DataFrame) -> DataFrame:
    """``(gram, n)``: counts of all character runs of length ORDER."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in _end_to_end(t.as_py() for batch in batches for t in batch.column(0)):
            for at in range(0, len(whole) - ORDER + 1, COUNTED_CHARS):
                held = whole[at : at + COUNTED_CHARS + ORDER - 1]
                codes = _codes(held)
                keys = _gram_keys(codes, ORDER)
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                grams = [held[i : i + ORDER] for i in first.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), pa.array(n)], names=["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes off counts of one, two, and three or more."""
    n1, n2, n3, n4 = (c or 0 for c in counts.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first())
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    raw = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return [min(max(d, 0.05), i + 0.95) for i, d in enumerate(raw)]


def fit(trusted: DataFrame) -> tuple[DataFrame, float]:
    """``(gram, gain, leave)`` for all n-grams up to ORDER, and the log probability of an unseen character.

    ``gain`` is what the n-gram adds to the log probability of its last
    character over the next shorter one; ``leave`` is the cost of using it as
    the context of a character.
    """
    spark = trusted.sparkSession
    path = new_work_dir(spark, "character-model")
    count_grams(trusted).write.parquet(f"{path}/{ORDER}")
    for size in range(ORDER - 1, 0, -1):
        longer = spark.read.parquet(f"{path}/{size + 1}")
        longer.groupBy(F.substring("gram", 2, size).alias("gram")).agg(F.count("*").alias("n")).write.parquet(f"{path}/{size}")
    lower, unseen = None, 0.0
    for size in range(1, ORDER + 1):
        counts = spark.read.parquet(f"{path}/{size}")
        discount = _discounts(counts)
        taken = F.when(F.col("n") == 1, discount[0]).when(F.col("n") == 2, discount[1]).otherwise(discount[2])
        same = Window.partitionBy("context")
        scored = counts.withColumn("context", F.substring("gram", 1, size - 1)).withColumn("total", F.sum("n").over(same))
        scored = scored.withColumn("left", F.sum(taken).over(same) / F.col("total"))
        if size == 1:
            row = scored.agg(F.max("left"), F.count("*")).first()
            unseen = float(np.log((row[0] or 1.0) / (row[1] + 1)))
            scored = scored.withColumn("below", F.lit(float(np.exp(unseen))))
        else:
            shorter = lower.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter"))
            scored = scored.withColumn("suffix", F.substring("gram", 2, size - 1)).join(shorter, "suffix")
            scored = scored.withColumn("below", F.col("left") * F.col("shorter"))
        scored = scored.withColumn("p", (F.col("n") - taken) / F.col("total") + F.col("below"))
        scored.select("gram", "context", "left", "p", F.log(F.col("p") / F.col("below")).alias("gain")).write.parquet(f"{path}/scored-{size}")
        lower = spark.read.parquet(f"{path}/scored-{size}")
    none = F.lit(0.0)
    levels = [spark.read.parquet(f"{path}/scored-{size}") for size in range(1, ORDER + 1)]
    weights = levels[0].select("gram", "gain", none.alias("leave"))
    for level in levels[1:]:
        contexts = level.groupBy("context").agg(none, F.log(F.first("left")))
        weights = weights.union(level.select("gram", "gain", none)).union(contexts)
    weights.groupBy("gram").agg(F.sum("gain").alias("gain"), F.sum("leave").alias("leave")).write.parquet(f"{path}/weights")
    return spark.read.parquet(f"{path}/weights"), unseen


class WeightShard:
    """Sorted keys and weights of some n-grams, by length."""

    def __init__(self, grams: list[str], gains: list[float], leaves: list[float]):
        self.tables = []
        sizes = np.array([len(g) for g in grams])
        for size in range(1, ORDER + 1):
            own = np.flatnonzero(sizes == size)
            if len(own):
                keys = _gram_keys(_codes("".join(grams[i] for i in own)), size)[::size]
                own = own[np.argsort(keys)]
                self.tables.append((size, np.sort(keys), np.array(gains)[own], np.array(leaves)[own]))

    def total(self, codes: np.ndarray) -> float:
        """Summed weights of a padded text: gains up to every letter, costs of leaving what stands before it."""
        total = 0.0
        for size, keys, gains, leaves in self.tables:
            before = size < ORDER
            grams = _gram_keys(codes[ORDER - size - before :], size)
            at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
            known = keys[at] == grams
            total += float(gains[at[before:]][known[before:]].sum())
            if before:
                total += float(leaves[at[:-1]][known[:-1]].sum())
        return total


def _row_key() -> Column:
    """Tells rows apart by all that their verdict depends on, with or without a doc_id."""
    return F.xxhash64("doc_id", F.coalesce("lang", F.lit("")), "text")


def perplexities(docs: DataFrame, weights: DataFrame, unseen: float) -> DataFrame:
    """``(row_key, doc_id, lang, chars, perplexity)`` of every document, by character."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "weight-sums")
    shards = max(1, -(-weights.count() // SHARD_WEIGHTS))
    for i in range(shards):
        part = weights.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == i).toArrow()
        shard = WeightShard(*(part[c].to_pylist() for c in ("gram", "gain", "leave")))

        def run(batches: Iterator[pa.RecordBatch], shard: WeightShard = shard) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [t.as_py() or "" for t in batch.column(3)]
                logs = [shard.total(_codes(_START + t)) if t else 0.0 for t in texts]
                columns = [*batch.columns[:3], pa.array([len(t) for t in texts], pa.int64()), pa.array(logs, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["row_key", "doc_id", "lang", "chars", "log"])

        rows = docs.select(_row_key().alias("row_key"), "doc_id", "lang", "text")
        rows.mapInArrow(run, "row_key bigint, doc_id bigint, lang string, chars bigint, log double").write.mode("append").parquet(path)
    # Equal rows have equal sums: they are added up together and dealt out again.
    copies = F.count("*") / shards
    sums = spark.read.parquet(path).groupBy("row_key", "doc_id", "lang", "chars").agg(
        (F.sum("log") / copies).alias("log"), copies.cast("int").alias("copies"))
    sums = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    mean = F.when(F.col("chars") == 0, 0.0).otherwise(-unseen - F.col("log") / F.col("chars"))
    return sums.select("row_key", "doc_id", "lang", "chars", F.exp(mean).alias("perplexity"))


def _trusted_texts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Texts of the trusted documents.  Their ids go to the texts in passes, so that no text is shuffled."""
    passes = max(1, -(-trusted_ids.count() // IDS_PER_PASS))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(passes))
    texts = docs.select("doc_id", "text")
    return reduce(DataFrame.unionByName, [
        texts.join(F.broadcast(trusted_ids.where(part == i)), "doc_id", "left_semi") for i in range(passes)
    ])


def judge(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``(row_key, doc_id, lang, perplexity, highest, accepted)`` of every document.

    ``trusted_ids`` has one column doc_id; the model learns from all of these documents.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "perplexities")
    weights, unseen = fit(_trusted_texts(docs, trusted_ids))
    perplexities(docs, weights, unseen).write.parquet(path)
    scored = spark.read.parquet(path).withColumn("language", F.coalesce("lang", F.lit("")))
    trusted = scored.where("chars > 0").join(trusted_ids, "doc_id", "left_semi")
    middle = F.percentile_approx("perplexity", 0.5, 10_000)
    # Both tables by language have one row for each language code of trusted documents.
    typical = F.broadcast(trusted.groupBy("language").agg(middle.alias("typical")))
    overall = trusted.agg(middle).first()[0] or 1.0

    def steadied(rows: DataFrame) -> DataFrame:
        level = F.coalesce("typical", F.lit(overall))
        share = F.col("chars") / (F.col("chars") + TYPICAL_CHARS)
        return rows.join(typical, "language", "left").withColumn("perplexity", F.pow("perplexity", share) * F.pow(level, 1 - share))

    high = F.percentile_approx("perplexity", HIGH_QUANTILE, 10_000) * TOLERANCE
    known = steadied(trusted)
    limits = F.broadcast(known.groupBy("language").agg(high.alias("highest")))
    anywhere = known.agg(high).first()[0]
    judged = steadied(scored).join(limits, "language", "left").withColumn("highest", F.coalesce("highest", F.lit(anywhere)))
    accepted = (F.col("chars") > 0) & F.coalesce(F.col("perplexity") <= F.col("highest"), F.lit(True))
    return judged.select("row_key", "doc_id", "lang", "perplexity", "highest", accepted.alias("accepted"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents that people marked as good."""
    return labels.where("quality = 1").select("doc_id").distinct()


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that read like trusted text of their language."""
    judged = judge(docs, trusted_documents(labels))
    accepted = judged.where("accepted").select("row_key").distinct()
    return docs.join(accepted, _row_key() == F.col("row_key"), "left_semi").select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of all documents."""
    return judge(read_table(spark, tables_dir, "documents"), trusted_documents(read_table(spark, tables_dir, "labels"))).drop("row_key")
