"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, base_dir)``, works on every document that the
one before kept, and returns a DataFrame.  ``run`` stores each stage's result
in the shared folder and reads it back for the next one.

All columns of the documents pass through unchanged, whatever their names, but
for ``text``, ``lang`` and ``n_chars``, which follow the text.  The last stage
puts ``ids``, ``decoded`` and ``n_tokens`` in place of the text and of columns
with those names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmstar.llm import bpe, language, mixing, neardup, privacy
from crmstar.llm.common import stored
from crmstar.llm.queries import TARGETS, pseudonym_key, tokenizer_file


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame], **changed: Column) -> DataFrame:
    """Result of ``work`` with the columns of ``docs``, which have other names meanwhile so that none clashes.

    ``changed`` gives new values for columns of ``docs`` that exist.
    """
    own = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    done = work(docs.select(*[F.col(f"`{c}`").alias(own.get(c, c)) for c in docs.columns]))
    return done.select(*[changed.get(c, F.col(own.get(c, c))).alias(c) for c in docs.columns])


def keep_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a language, and set ``lang`` to the one found in the others."""
    samples = language.sample_by_language(docs)
    return _apart(docs, lambda rows: language.identify_language(rows, samples).where(F.col("lang_pred") != language.UNKNOWN), lang=F.col("lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its shingles of five words."""
    kept = neardup.near_duplicates(docs.select("doc_id", "text")).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return _apart(docs, lambda rows: rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
                  .withColumn("same", F.xxhash64("text")).dropDuplicates(["doc_id", "same"]))


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by linked pseudonyms and bring ``n_chars`` up to date."""
    key = pseudonym_key(spark)
    return _apart(docs, lambda rows: privacy.pseudonymize(rows, key), n_chars=F.char_length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents so that good, weak and toxic text have their target shares."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return _apart(docs, lambda rows: mixing.mixed_corpus(rows, mixing.quality_domains(labels), TARGETS))


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with their number and the text that they decode to."""
    encoded = bpe.encode_documents(docs, bpe.WordBpe(tokenizer_file("word_bpe_49k.json")))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("languages", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("mixture", mix_domains),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages on the table ``documents`` of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
