"""The quality classifier on held-out labels, and clusters against a plain version."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from crmstar.llm import centroids, quality, queries


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    found = queries.document_quality(spark, sf001)
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    held_out = [(r["quality"], r["score"], r["predicted"]) for r in found.where("held_out").join(labels, "doc_id").collect() if r["quality"] is not None]
    good, poor = [s for q, s, _ in held_out if q == 1], [s for q, s, _ in held_out if q == 0]
    assert len(good) > 40 and len(poor) > 5
    assert sum((g > p) + (g == p) / 2 for g in good for p in poor) / len(good) / len(poor) > 0.95
    assert sum(q == p for q, _, p in held_out) >= 0.93 * len(held_out)


def test_quality_of_odd_texts(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(13)] + [(None, 1), (3, None)], "doc_id long, label int")
    for model in (quality.fit(odd_docs, labels), quality.fit(odd_docs, labels.where("label = 1")), quality.fit(no_docs, labels), quality.fit(odd_docs, labels.where("false"))):
        rows = quality.score_quality(odd_docs.withColumn("again", F.col("text")), model).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
        by_text = {}
        assert all(by_text.setdefault(r["again"] or "", r["score"]) == r["score"] for r in rows)
    assert {r["score"] for r in rows} == {0.5}
    assert quality.score_quality(no_docs, model).count() == 0


def _plain(vectors: list, k: int, rounds: int, size: int) -> dict:
    """Clusters with Python's own integers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    seeds = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]
    centres = [x for _, x in seeds]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    for _ in range(rounds):
        own = [min(range(len(centres)), key=lambda c: far(x, centres[c])) for _, x in kept]
        groups = [[x for (_, x), o in zip(kept, own) if o == c] for c in range(len(centres))]
        centres = [[sum(col) // len(g) for col in zip(*g)] if g else c for g, c in zip(groups, centres)]
    out = {}
    for i, x in kept:
        c = min(range(len(centres)), key=lambda c: far(x, centres[c]))
        out[i] = c, far(x, centres[c]), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    return out


def test_clusters_equal_a_plain_version(spark, sf001):
    rows = [(r["vec_id"], list(r["embedding"])) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").where("vec_id < 500").collect()]
    rows += [(10_000 + i, v) for i, v in enumerate([None, [], [0.5] * 63, [0.0] * 64, [None] + [0.1] * 63, [float("nan")] + [0.1] * 63, [float("inf")] * 64, rows[0][1], [-3.25] * 64])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("taken")).repartition(5)
    found = centroids.cluster_vectors(table).collect()
    plain = _plain(rows, 8, 10, 64)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in found} == plain and len(found) == len(plain)
    for r in found:
        assert r["cluster_inertia"] == sum(d for c, d, _ in plain.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d, _ in plain.values())


def test_ties_go_to_the_smaller_cluster_and_few_vectors_are_enough(spark):
    same = spark.createDataFrame([(i, [0.25] * 64) for i in range(20)], "vec_id long, embedding array<double>")
    assert {(r["cluster"], r["distance"]) for r in centroids.cluster_vectors(same).collect()} == {(0, 0)}
    two = spark.createDataFrame([(1, [0.0] * 64), (2, [1.0] * 64)], "vec_id long, embedding array<double>")
    assert sorted(r["cluster"] for r in centroids.cluster_vectors(two).collect()) == [0, 1]
    assert centroids.cluster_vectors(two.where("false")).count() == 0
