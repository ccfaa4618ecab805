"""Approximate nearest neighbours by NN-descent and greedy graph search.

Vectors are dealt into blocks of bounded size.  Within each block, NN-descent
builds a graph that links every vector to its nearest ones: neighbours of a
common neighbour are likely neighbours themselves, so each round joins every
vector's neighbours with each other and keeps the best links.  Queries then
walk each block's graph greedily, and the blocks' best finds are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmstar.llm.common import stored

#: Vectors of a block, links of a vector, and neighbours (with reverse ones) that a round compares.
BLOCK, LINKS, COMPARED = 16_384, 20, 32
#: Finds that a search keeps open, starting points, and steps taken at once.
WIDTH, STARTS, STEPS = 400, 256, 16
_QUERIES = 512
#: Doublings of the squared length within a block: the longest vector is at most four times as long as the shortest.
_SPREAD = 4


def _usable(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors of ``size`` finite components that are not all zero, in double precision."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") == size))
            .where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)))


def _bands(levels: list[tuple[int, int, float]]) -> dict[int, tuple[int, int, float]]:
    """First block, number of blocks and largest squared length for each level of squared length.

    ``levels`` has level, number of vectors and largest squared length.  Levels
    close to each other share their blocks.
    """
    out, first, left = {}, 0, sorted(levels, reverse=True)
    while left:
        band = [x for x in left if x[0] > left[0][0] - _SPREAD]
        blocks = -(-sum(n for _, n, _ in band) // BLOCK)
        out |= {level: (first, blocks, band[0][2]) for level, _, _ in band}
        first, left = first + blocks, left[len(band):]
    return out


def _blocks(usable: DataFrame, copies: int) -> DataFrame:
    """One row for each different vector: its block and place, and the smallest ``copies`` ids that have it.

    ``code`` holds the vector in bytes for building the graph.  One more
    component lifts all vectors of a block to the same length, which turns the
    largest inner product into the smallest distance.  Blocks hold vectors of
    similar length: beside a far longer one, all others would look alike.
    """
    ranked = usable.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("n") <= copies)
    nodes = stored(ranked.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("members")), "neighbours")
    square = F.greatest(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x), F.lit(1e-300))
    nodes = nodes.withColumn("square", square).withColumn("level", F.floor(F.log2("square")))
    bands = _bands([tuple(r) for r in nodes.groupBy("level").agg(F.count("*"), F.max("square")).collect()])
    if not bands:
        return nodes.select(F.lit(0).alias("block"), F.lit(0).alias("place"), F.lit(0).alias("size"), "vector", "members", F.lit(b"").alias("code"))
    of = lambda k: F.create_map(*[F.lit(x) for level, band in bands.items() for x in (level, band[k])])[F.col("level")]
    nodes = nodes.withColumns({"block": (of(0) + F.pmod(F.xxhash64("vector"), of(1))).cast("int"), "longest": of(2)})
    within = Window.partitionBy("block")
    nodes = nodes.withColumns({"place": F.row_number().over(within.orderBy(F.col("members")[0])) - 1, "size": F.count("*").over(within).cast("int")})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            longest = batch.column("longest").to_numpy()
            lift = np.sqrt(np.maximum(longest - batch.column("square").to_numpy(), 0))
            # Half precision is enough for the graph; the length becomes 1.
            code = (np.hstack([flat, lift[:, None]]) / np.sqrt(longest)[:, None]).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("block", "place", "size", "vector", "members")), pa.array([c.tobytes() for c in code], pa.binary())],
                ["block", "place", "size", "vector", "members", "code"])

    return stored(nodes.mapInArrow(encode, "block int, place int, size int, vector array<double>, members array<long>, code binary"), "neighbours")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Better links among the members of each centre; rows come by centre."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        key = table.column("block").to_numpy().astype(np.int64) << 32 | table.column("centre").to_numpy()
        whole = int(np.searchsorted(key, key[-1])) if len(key) else 0
        if whole:
            yield from _pairs(table.slice(0, whole), key[:whole])
        rest = table.slice(whole)
    if rest is not None and rest.num_rows:
        yield from _pairs(rest, rest.column("block").to_numpy().astype(np.int64) << 32 | rest.column("centre").to_numpy())


def _pairs(table: pa.Table, key: np.ndarray, each: int = 4) -> Iterator[pa.RecordBatch]:
    """At most ``each`` new links of a member through one centre."""
    starts = np.flatnonzero(np.append(True, np.diff(key) != 0))
    counts = np.diff(np.append(starts, len(key)))
    codes = np.frombuffer(b"".join(table.column("code").to_pylist()), np.float16).reshape(len(key), -1).astype(np.float32)
    member, block = table.column("member").to_numpy(), table.column("block").to_numpy()
    fresh, worst = table.column("fresh").to_numpy(zero_copy_only=False), table.column("worst").to_numpy()
    for low in range(0, len(starts), 512):
        n, first = counts[low:low + 512], starts[low:low + 512]
        wide = int(n.max())
        at = first[:, None] + np.arange(wide)
        real = np.arange(wide) < n[:, None]
        at = np.where(real, at, first[:, None])
        own = codes[at]
        near = own @ own.transpose(0, 2, 1)
        use = real[:, :, None] & real[:, None, :] & (fresh[at][:, :, None] | fresh[at][:, None, :])
        use &= (member[at][:, :, None] != member[at][:, None, :]) & (near > worst[at][:, :, None])
        near = np.where(use, near, -np.inf)
        top = np.argpartition(-near, min(each, wide) - 1, 2)[:, :, :each]
        best = np.take_along_axis(near, top, 2)
        c, i, k = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(block[at[c, i]]), pa.array(member[at[c, i]]), pa.array(member[at[c, top[c, i, k]]]), pa.array(best[c, i, k])],
            ["block", "source", "target", "near"])


def neighbour_graph(nodes: DataFrame, rounds: int = 8, enough: float = 0.02) -> DataFrame:
    """``block, source, target``: the nearest vectors found for each vector of ``nodes``.

    Ends when a round changes less than the share ``enough`` of all links.
    """
    codes = nodes.select("block", "place", "code")
    drawn = F.explode(F.transform(F.sequence(F.lit(1), F.lit(LINKS)), lambda k: F.pmod(F.xxhash64("place", "block", k), F.col("size")).cast("int")))
    links = (nodes.select("block", F.col("place").alias("source"), drawn.alias("target")).where("source <> target").distinct()
             .withColumns({"near": F.lit(-2.0).cast("float"), "fresh": F.lit(True)}))
    links = stored(links, "neighbours")
    for _ in range(rounds):
        worst = links.groupBy("block", "source").agg(F.when(F.count("*") >= LINKS, F.min("near")).otherwise(F.lit(-2.0)).cast("float").alias("worst"))
        known = codes.join(worst.withColumnRenamed("source", "place"), ["block", "place"], "left").withColumn("worst", F.coalesce("worst", F.lit(-2.0).cast("float")))
        both = links.select("block", F.col("source").alias("centre"), F.col("target").alias("member"), "fresh").unionByName(
            links.select("block", F.col("target").alias("centre"), F.col("source").alias("member"), "fresh"))
        chance = Window.partitionBy("block", "centre").orderBy(F.col("fresh").desc(), F.xxhash64("member", "centre"))
        both = both.withColumn("n", F.row_number().over(chance)).where(F.col("n") <= COMPARED).drop("n")
        met = both.join(known.withColumnRenamed("place", "member"), ["block", "member"])
        found = (met.repartition("block", "centre").sortWithinPartitions("block", "centre")
                 .mapInArrow(_compare, "block int, source int, target int, near float"))
        merged = (links.withColumn("fresh", F.lit(False)).unionByName(found.withColumn("fresh", F.lit(True)))
                  .groupBy("block", "source", "target").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh")))
        best = Window.partitionBy("block", "source").orderBy(F.col("near").desc(), "target")
        links = stored(merged.withColumn("n", F.row_number().over(best)).where(F.col("n") <= LINKS).drop("n"), "neighbours")
        total, changed = links.agg(F.count("*"), F.count_if("fresh")).first()
        if changed <= enough * total:
            break
    return links.select("block", "source", "target")


def graph_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of the best vectors that a greedy walk finds, best first.

    ``graph`` holds each vector's neighbours, -1 where it has fewer.  All
    queries walk at the same time: each visits the neighbours of its best
    finds, until the best ``width`` of them have all been visited.
    """
    n, q = len(vectors), len(queries)
    start = np.linspace(0, n - 1, min(n, STARTS)).astype(np.int64)
    seen = np.zeros((q, n), bool)
    seen[:, start] = True
    place = np.tile(start, (q, 1))
    near = queries @ vectors[start].T
    done = np.zeros(place.shape, bool)
    while True:
        if near.shape[1] > width:
            top = np.argpartition(-near, width - 1, 1)[:, :width]
            near, place, done = (np.take_along_axis(x, top, 1) for x in (near, place, done))
        waiting = np.where(done, -np.inf, near)
        take = min(STEPS, waiting.shape[1])
        chosen = np.argpartition(-waiting, take - 1, 1)[:, :take]
        real = np.take_along_axis(waiting, chosen, 1) > -np.inf
        if not real.any():
            break
        np.put_along_axis(done, chosen, True, 1)
        row, column = np.nonzero(real)
        to = graph[place[row, chosen[row, column]]]
        row = np.repeat(row, graph.shape[1])[to.ravel() >= 0]
        to = to[to >= 0]
        new = ~seen[row, to]
        row, to = np.divmod(np.unique(row[new] * n + to[new]), n)
        seen[row, to] = True
        count = np.bincount(row, minlength=q)
        column = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        more = np.full((q, count.max(initial=0)), -np.inf, near.dtype)
        at = np.zeros(more.shape, np.int64)
        more[row, column] = np.einsum("ij,ij->i", queries[row], vectors[to])
        at[row, column] = to
        near, place, done = np.hstack([near, more]), np.hstack([place, at]), np.hstack([done, more == -np.inf])
    order = np.argsort(-near, 1, kind="stable")
    return np.take_along_axis(place, order, 1), np.take_along_axis(near, order, 1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product found for each query.

    Both tables have ``vec_id`` and ``embedding``.  A row with the query's own
    id is no candidate.  Nearest come first, ties by the smaller id; scores are
    exact.  Vectors that are null or zero, have a null or non-finite component,
    or differ in size from most others take no part.
    """
    size = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = size[0] if size else 1
    nodes = _blocks(_usable(vectors, size), k + 1)
    graph = neighbour_graph(nodes)
    back = graph.select("block", F.col("target").alias("source"), F.col("source").alias("target"))
    few = Window.partitionBy("block", "source").orderBy(F.xxhash64("source", "target"))
    back = back.withColumn("n", F.row_number().over(few)).where(F.col("n") <= LINKS).drop("n")
    lists = graph.unionByName(back).groupBy("block", F.col("source").alias("place")).agg(F.collect_set("target").alias("links"))
    index = stored(nodes.drop("code", "size").join(lists, ["block", "place"], "left"), "neighbours")

    asked = stored(_usable(queries, size).dropDuplicates(["vec_id"]), "neighbours")
    blocks = [r[0] for r in index.select("block").distinct().collect()]
    parts = max(1, -(-asked.count() // (4 * _QUERIES)))
    every = F.explode(F.array(*map(F.lit, blocks)) if blocks else F.array().cast("array<int>")).alias("block")
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).select("vec_id", "vector", "part", every)
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(block: pa.Table, own: pa.Table) -> pa.Table:
        out = []
        if block.num_rows and own.num_rows:
            block = block.sort_by("place")
            matrix = lambda table: table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
            exact, asking, ids = matrix(block), matrix(own), own.column("vec_id").to_numpy()
            links = [x or [] for x in block.column("links").to_pylist()]
            edges = np.full((len(links), max(1, *map(len, links), 1)), -1, np.int64)
            for i, x in enumerate(links):
                edges[i, :len(x)] = x
            members = block.column("members").to_pylist()
            for low in range(0, len(ids), _QUERIES):
                some = asking[low:low + _QUERIES]
                # Single precision may mistake the order of close ones, so a few more are scored exactly.
                places, _ = graph_search(exact.astype(np.float32), edges, some.astype(np.float32))
                places = places[:, :2 * k + 2]
                scores = np.einsum("qkd,qd->qk", exact[places], some)
                for query, at, score in zip(ids[low:low + _QUERIES].tolist(), places.tolist(), scores.tolist()):
                    found = sorted((-s, m) for s, p in zip(score, at) for m in members[p] if m != query)[:k]
                    out += [(query, m, -s) for s, m in found]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    found = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
