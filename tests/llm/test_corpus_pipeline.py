"""The whole pipeline over the smallest tables, with copies, leaks and missing texts added for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from drivepulse.sources.tables import read_table
from tests.frames import data_dir

COPY, LEAK, MISSING = 1_000_000, 2_000_000, 3_000_000


def test_pipeline_keeps_clean_documents_only(spark, scratch):
    tables = {name: read_table(spark, data_dir("sf0.001"), name) for name in ("documents", "labels", "benchmark")}
    documents, item = tables["documents"], tables["benchmark"].where("length(text) > 100").orderBy("item_id").first()["text"]
    good = documents.join(tables["labels"].where("quality = 1"), "doc_id", "left_semi")
    copies = good.withColumn("doc_id", F.col("doc_id") + COPY)
    leaks = good.orderBy("doc_id").limit(5).withColumn("doc_id", F.col("doc_id") + LEAK)
    leaks = leaks.withColumn("text", F.concat("text", F.lit(f"\n{item} "), "text"))
    nothing = documents.limit(1).select([F.lit(None).cast(t).alias(c) for c, t in documents.dtypes])
    missing = nothing.withColumn("doc_id", F.lit(MISSING).cast("bigint"))
    tables["documents"] = documents.union(copies.select(documents.columns)).union(leaks.select(documents.columns)).union(missing)
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")

    tokens = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, scratch).collect()}
    kept = set(tokens)
    assert kept <= {r["doc_id"] for r in tables["documents"].select("doc_id").collect()}
    # A copy stays only where it lost a shared line that its original keeps, and so is no near copy any more.
    assert all(tokens[i + COPY] < tokens[i] for i in kept if i + COPY in kept)
    assert not any(LEAK <= i < MISSING for i in kept)
    clean = {r["doc_id"] for r in good.select("doc_id").collect()}
    assert len(clean & {i % COPY for i in kept}) > 0.9 * len(clean)
