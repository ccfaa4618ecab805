"""The stages from documents to token ids, on odd rows and columns with clashing names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
CLASHING = ["id", "same", "tokens", "posterior", "rate", "copies", "score", "replaced", "kept"]


@pytest.fixture(scope="module")
def corpus(spark, sf0001, odd_docs, scratch):
    """A folder with documents (some odd, some repeated) and their labels."""
    base = f"{scratch}/corpus"
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = odd_docs.select((F.col("doc_id") + 1_000_000).alias("doc_id"), "text", "lang", "source", F.char_length("text").cast("long").alias("n_chars"))
    docs = docs.unionByName(odd).withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHING})
    docs.coalesce(2).write.parquet(f"{base}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{base}/labels.parquet")
    return base


def test_all_stages_keep_the_documents_own_columns(spark, corpus):
    docs = given = spark.read.parquet(f"{corpus}/documents.parquet")
    own = {r["doc_id"]: r for r in given.collect()}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, corpus).persist()
        rows = docs.collect()
        assert rows, name
        for r in rows:
            assert all(r[c] == own[r["doc_id"]][c] for c in [*CLASHING, "source"]), name
        if name != "token ids":
            assert docs.schema.names == given.columns
        if name == "languages":
            assert all(any(c.isalpha() for c in r["text"]) and r["lang"] for r in rows)
        if name == "near duplicates":
            assert len({r["doc_id"] for r in rows}) == len(rows) < before.count()
            assert sum("sat on the mat, and" in r["text"] for r in rows) == 1
        if name == "personal data":
            assert all(r["n_chars"] == len(r["text"]) for r in rows) and len(rows) == before.count()
        if name == "token ids":
            assert len(rows) == before.count() and all(len(r["ids"]) == 4 * r["n_tokens"] for r in rows)


def test_the_whole_run(spark, corpus, scratch):
    assert corpus_pipeline.run(spark, corpus).count() > 50
    none = f"{scratch}/no_corpus"
    for table in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{table}.parquet").where("false").write.parquet(f"{none}/{table}.parquet")
    assert corpus_pipeline.run(spark, none).count() == 0
