"""Operators that compare documents with each other, against brute force on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from crmstar.llm import mixing, neardup, neighbours, repeats, sharding
from crmstar.operators.components import component_roots


def _documents(spark, seed: int = 1):
    """Invented word salad with copies, edited copies and a passage that many texts share."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    salad = lambda n: " ".join(draw.choices(words, k=n))
    texts = [salad(draw.randint(1, 150)) for _ in range(60)]
    passage = salad(60)
    for _ in range(25):
        texts.append(f"{salad(20)} {passage} {salad(30)}")
    base = salad(120).split()
    for _ in range(40):
        new = list(base)
        for _ in range(draw.randint(0, 6)):
            new[draw.randrange(len(new))] = draw.choice(words)
        texts.append(" ".join(new))
    return spark.createDataFrame(list(enumerate(texts + texts[:5])), "doc_id long, text string").repartition(5)


def _sets(texts, words):
    out = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    return out


def _components(sets, percent):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    for docs in (_documents(spark), odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])):
        sets = _sets([tuple(r) for r in docs.select("doc_id", "text").collect()], 4)
        expected = _components(sets, 80)
        rows = neardup.near_duplicates(docs, words=4).collect()
        assert {r["doc_id"]: r["component_id"] for r in rows} == expected
        assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    assert neardup.near_duplicates(odd_docs).count() == odd_docs.count()
    assert neardup.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select((F.col("id") * 7 % 200).alias("a"), ((F.col("id") + 1) * 7 % 200).alias("b"))
    assert {r["root"] for r in component_roots(links, lambda df: df.checkpoint()).collect()} == {0}


def test_parity_never_rules_out_a_link():
    """Sketches differ in no more bits than the sets do in elements."""
    draw = np.random.default_rng(3)
    for _ in range(50):
        one, two = (set(draw.integers(0, 1 << 40, 80).tolist()) for _ in range(2))
        flipped = Counter(x % neardup.PARITY for x in one ^ two)
        assert sum(n % 2 for n in flipped.values()) <= len(one ^ two)


def test_repeated_passages_equal_brute_force(spark, odd_docs, no_docs):
    for docs in (_documents(spark, 2), odd_docs.select("doc_id", "text").where("doc_id is not null").dropDuplicates(["doc_id"])):
        texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
        seen = Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
        for r in repeats.remove_repeats(docs).collect():
            text = texts[r["doc_id"]]
            gone = np.zeros(len(text) + 1, bool)
            for k in range(len(text) - 199):
                if seen[text[k:k + 200]] > 1:
                    gone[k:k + 200] = True
            assert bytes(r["text"]) == bytes(b for b, g in zip(text, gone) if not g)
            assert (r["n_removed"], r["n_spans"]) == (gone.sum(), (np.diff(np.append(0, gone)) == 1).sum())
    assert repeats.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeats.remove_repeats(no_docs).count() == 0


def _smallest_capacity(sizes, shards):
    def needed(capacity):
        n, room = 1, capacity
        for s in sizes:
            if s > room:
                n, room = n + 1, capacity
            room -= s
        return n

    return next(c for c in range(max(max(sizes), -(-sum(sizes) // shards)), sum(sizes) + 1) if needed(c) <= shards)


def test_capacity_is_the_smallest_with_many_groups_in_each_cell(monkeypatch):
    def opened(groups, ranges, shift):
        cells = {}
        for key, size in groups:
            if any(a <= key <= b for a, b in ranges):
                cells.setdefault(key >> shift, []).append(size)
        return [sharding.Cell(c << shift, (c + 1 << shift) - 1, sum(x), len(x), max(x)) for c, x in cells.items()]

    monkeypatch.setattr(sharding, "_opened", opened)
    draw = random.Random(11)
    for case in range(300):
        kinds = draw.choice([[1], [1, 2, 3], [1, 3, 50, 400], [7, 1000]])
        groups = [(draw.randrange(1 << 60), draw.choice(kinds)) for _ in range(draw.choice([1, 5, 40, 600]))]
        shards = draw.choice([1, 2, 3, 8, 20])
        cuts, capacity = sharding.minimax_cuts(groups, shards, cell_bits=draw.choice([2, 4, 6]))
        assert capacity == _smallest_capacity([s for _, s in sorted(groups)], shards), case
        loads = Counter()
        for key, size in groups:
            loads[sum(key >= c for c in cuts)] += size
        assert len(cuts) < shards and max(loads.values()) == capacity, case


def test_shards_are_as_even_as_their_order_allows(spark, odd_docs, no_docs):
    draw = random.Random(5)
    sizes = [(draw.randrange(1 << 60), draw.choice([1, 3, 50, 400])) for _ in range(3000)]
    groups = spark.createDataFrame(sizes, "key long, size long")
    cuts, capacity = sharding.minimax_cuts(groups, 8)
    in_order = [s for _, s in sorted(sizes)]
    assert capacity == _smallest_capacity(in_order, 8)
    loads = Counter()
    for key, size in sizes:
        loads[sum(key >= c for c in cuts)] += size
    assert len(loads) == 8 and max(loads.values()) == capacity
    rows = sharding.shard_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["shard"] < 8 for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({(r["text_crc32"], r["size"]): r["shard"] for r in rows}) == len({(r["text_crc32"], r["size"], r["shard"]) for r in rows})
    assert sharding.shard_documents(no_docs).count() == 0


def test_neighbours_reach_the_recall(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:160] = vectors[7]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3001, [0.0] * 24), (3002, [float("nan")] * 24), (3003, [None] * 24), (3004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 50 = 0"), 20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    exact, hits = vectors.astype(float), 0
    assert sorted(found) == list(range(0, 3000, 50))
    for q, got in found.items():
        scores = exact @ exact[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        hits += len({i for i, _ in got} & set(best.tolist()))
        assert got == sorted(got, key=lambda x: (-x[1], x[0])) and np.allclose([s for _, s in got], scores[[i for i, _ in got]])
    assert hits >= 0.9 * 20 * len(found)
    assert neighbours.nearest(table.where("vec_id < 5"), table.where("vec_id = 2"), 20).count() == 4
    assert neighbours.nearest(table.where("false"), table.where("false"), 20).count() == 0


def test_a_very_long_vector_does_not_blur_the_graph(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(2000, 12))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[5] *= 30_000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    nodes = neighbours._blocks(neighbours._usable(table, 12), 1)
    ids = {(r["block"], r["place"]): r["members"][0] for r in nodes.collect()}
    near = np.argsort(-vectors @ np.delete(vectors, 5, 0).T, 1)[:, 1:11]
    near += near >= 5  # places after the long vector
    links = {}
    for r in neighbours.neighbour_graph(nodes).collect():
        links.setdefault(ids[r["block"], r["source"]], set()).add(ids[r["block"], r["target"]])
    hits = sum(len(links[i] & set(near[i].tolist())) for i in range(2000) if i != 5)
    assert hits >= 0.9 * 10 * 1999


def test_rates_meet_the_targets(spark, odd_docs, no_docs):
    members = spark.createDataFrame([(i, 10 + i % 7, [0.9, 0.1] if i % 4 else [0.2, 0.8]) for i in range(400)], "doc_id long, tokens long, posterior array<double>")
    rated = mixing.with_copies(members, mixing.fit_rates(members, {"a": 0.5, "b": 0.5}))
    total = members.agg(F.sum("tokens")).first()[0]
    got = rated.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[k]) for k in (0, 1)], F.min("rate"), F.avg(F.col("copies") - F.col("rate"))).first()
    assert abs(got[0] / total - 0.5) < 0.01 and abs(got[1] / total - 0.5) < 0.01
    assert got[2] >= 0 and abs(got[3]) < 0.1
    # Domains that are hard to tell apart take many small steps.
    alike = members.withColumn("posterior", F.expr("if(doc_id % 4 > 0, array(0.75D, 0.25D), array(0.25D, 0.75D))"))
    share = alike.withColumn("rate", mixing.fit_rates(alike, {"a": 0.4, "b": 0.6})).agg(F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[0])).first()[0] / total
    assert abs(share - 0.4) <= 0.001
    labels = spark.createDataFrame([(6, 1, 0), (12, 0, 0), (None, 1, 1), (99, None, None)], "doc_id long, quality int, toxic int")
    for docs in (odd_docs, no_docs):
        mixed = mixing.mix_documents(docs, mixing.quality_domains(labels), {"good": 0.9, "weak": 0.1, "toxic": 0.0})
        assert mixed.count() == docs.count()
        assert mixing.mixed_corpus(docs, mixing.quality_domains(labels), {"good": 1.0, "weak": 1.0}).columns == docs.columns


def test_toxic_documents_leave_the_mixture(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    mixed = mixing.mix_documents(docs, mixing.quality_domains(labels), {"good": 0.92, "weak": 0.08, "toxic": 0.0}).join(labels, "doc_id")
    assert mixed.where("toxic = 1 and copies > 0").count() <= 0.05 * mixed.where("toxic = 1").count()
    assert mixed.where("toxic = 0 and quality = 1 and copies = 0").count() == 0
