"""The corpus operators applied to whole stored tables.

Each function takes the session and the folder that holds the tables
(``documents``, ``embeddings``, ``labels``) and returns one row for each
document or query.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmstar.llm import alignment, bpe, centroids, language, merkle, mixing, neardup, neighbours, privacy, quality, repeats, sharding, wordpiece

#: Shares of all tokens that the mixture gives to each domain.
TARGETS = {"good": 0.92, "weak": 0.08, "toxic": 0.0}


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of ``spark.crmstar.pseudonymKey``; a fresh one where none is set.

    With a fresh key, pseudonyms link documents within one run only.
    """
    return spark.conf.get("spark.crmstar.pseudonymKey", None) or secrets.token_hex(32)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    samples = language.sample_by_language(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), samples).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, base_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of near duplicates of every document, on shingles of four words."""
    return neardup.near_duplicates(_table(spark, base_dir, "documents"), words=4, percent=80)


def document_pseudonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with personal data replaced by linked pseudonyms."""
    return privacy.pseudonymize(_table(spark, base_dir, "documents").select("doc_id", "text"), pseudonym_key(spark))


def document_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    encoded = bpe.encode_documents(_table(spark, base_dir, "documents").select("doc_id", "text"),
                                   bpe.WordBpe(tokenizer_file("word_bpe_49k.json")))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate and number of copies of every document for the target mixture."""
    return mixing.mix_documents(_table(spark, base_dir, "documents"),
                                mixing.quality_domains(_table(spark, base_dir, "labels")), TARGETS)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    left = repeats.remove_repeats(_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greedy word-piece length of every document."""
    return wordpiece.count_tokens(_table(spark, base_dir, "documents"),
                                  wordpiece.read_vocabulary(tokenizer_file("byte_bpe_50k.json")))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return merkle.compare_with_edits(_table(spark, base_dir, "documents"))


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    aligner = alignment.Aligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    aligned = alignment.align_tokens(_table(spark, base_dir, "documents").select("doc_id", "text"), aligner)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = alignment.count_links(alignment.stored_alignment(aligned.withColumn("groups_sha256", digest).drop("groups")))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that a document is of good quality, learned from four fifths of the labelled ones."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, quality.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding among eight, and how tight the clusters are."""
    return centroids.cluster_vectors(_table(spark, base_dir, "embeddings"))
