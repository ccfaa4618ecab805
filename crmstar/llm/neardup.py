"""Near-duplicate detection with b-bit MinHash.

A document is the set of its word shingles.  Bands of its minima send alike
documents to the same buckets.  The low bits of all minima, packed into a few
integers, then estimate how alike two documents of a bucket are, by counting
equal bits and correcting for chance.  What passes is confirmed on the full
sets, so a link is never a guess.

Buckets are worked off without forming all pairs.  Each member is first held
against one central member.  That joins nearly all of a group of copies, and
only documents that are still in different components are compared again.
Those are told apart by parity sketches: 2048 bits, of which each shingle flips
one.  Two sets differ in at least as many shingles as their sketches in bits,
so the sketches rule out pairs without ever losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmstar.llm.common import mixed, stored, text_buffer, text_slices
from crmstar.operators.components import component_roots

#: 32 bands of 5 minima: two documents of similarity 0.8 share no band in 3 of a million cases.
BANDS, ROWS, BITS = 32, 5, 2
_MINIMA = BANDS * ROWS
PARITY = 2048
#: Estimates this far below the wanted similarity (over 4 standard errors) are still confirmed.
MARGIN = 0.16
_random = np.random.default_rng(20240201)
_FACTORS = _random.integers(0, 1 << 63, _MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A random number for each byte and place in a word; places repeat after 64 bytes with another factor.
_LETTERS = _random.integers(0, 1 << 63, (64, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the different shingles of each text.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    of fewer words is one shingle, and one without words has none.
    """
    solid = ~_SPACE[data]
    before = np.append(False, solid[:-1]) if len(data) else solid
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    starts = np.flatnonzero(solid & ~before)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * (len(bounds) - 1)
    number = np.cumsum(solid & ~before) - 1
    place = (np.arange(len(data)) - starts[np.maximum(number, 0)])[solid]
    letters = _LETTERS[place & 63, _LOWER[data[solid]]] * (mixed((place >> 6).astype(np.uint64) + np.uint64(1)) | np.uint64(1))
    first = np.searchsorted(np.flatnonzero(solid), starts) if len(letters) < len(data) else starts
    hashes = mixed(np.add.reduceat(letters, first))
    edges = np.searchsorted(starts, bounds)
    padded = np.append(hashes, np.zeros(words, np.uint64))
    left = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(hashes))  # words from here to the text's end
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        joined += np.where(left > k, mixed(padded[k:k + len(hashes)] + np.uint64(k + 1)), np.uint64(0))
    joined = mixed(joined)
    return [np.unique(joined[a:max(b - words + 1, a + 1)]) if b > a else joined[:0] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signature of each set, none of them empty."""
    out = np.empty((len(sets), _MINIMA), np.uint64)
    at = 0
    while at < len(sets):  # as many sets at a time as fit the processor's cache
        upto, size = at + 1, len(sets[at])
        while upto < len(sets) and size + len(sets[upto]) <= 1 << 14:
            size += len(sets[upto])
            upto += 1
        flat = np.concatenate(sets[at:upto])
        starts = np.cumsum([0, *map(len, sets[at:upto - 1])])
        for k, factor in enumerate(_FACTORS):
            out[at:upto, k] = np.minimum.reduceat(flat * factor, starts)
        at = upto
    return out


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    """Set size, identity of the set, band keys and packed low bits of each document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(*text_buffer(batch.column("text")), words)
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            lows = minima([sets[i] for i in some]) if len(some) else np.zeros((0, _MINIMA), np.uint64)
            keys = np.zeros((len(some), BANDS), np.uint64)
            for k in range(ROWS):
                keys = mixed(keys + lows[:, k::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
            bits = (mixed(lows) & np.uint64((1 << BITS) - 1)).reshape(len(some), -1, 64 // BITS)
            packed = (bits << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(2, dtype=np.uint64)
            identity = np.zeros((len(sets), 2), np.uint64)
            for i in some:
                identity[i] = sets[i].sum(dtype=np.uint64), np.bitwise_xor.reduce(sets[i] * _FACTORS[0])
            lists = lambda rows: pa.FixedSizeListArray.from_arrays(pa.array(rows.view(np.int64).ravel()), rows.shape[1]).cast(pa.list_(pa.int64()))
            parity = np.packbits(np.array([np.bincount((sets[i] & np.uint64(PARITY - 1)).astype(np.int64), minlength=PARITY) & 1 for i in some], np.uint8).reshape(len(some), PARITY), axis=1)
            places = np.full(len(sets), -1)
            places[some] = np.arange(len(some))
            take = pa.array(places, mask=places < 0)
            identity = identity.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(identity[:, 0].copy()), pa.array(identity[:, 1].copy()), lists(keys).take(take), lists(packed).take(take), lists(parity.view(np.uint64)).take(take)],
                ["doc_id", "n_shingles", "set_sum", "set_mix", "bands", "bits", "parity"])

    return docs.mapInArrow(work, "doc_id long, n_shingles long, set_sum long, set_mix long, bands array<long>, bits array<long>, parity array<long>")


def estimated_similarity(one: Column, other: Column) -> Column:
    """Similarity of two packed signatures: the share of equal minima, less those equal by chance."""
    different = F.lit(0)
    for k in range(_MINIMA * BITS // 64):
        x = one[k].bitwiseXOR(other[k])
        different += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    chance = 1 / (1 << BITS)
    return (1 - different / _MINIMA - chance) / (1 - chance)


def _may_be_alike(one: Column, other: Column, percent: int) -> Column:
    """False only for pairs that differ in too many shingles; both have ``n`` and ``parity``."""
    flipped = F.lit(0)
    for k in range(PARITY // 64):
        flipped += F.bit_count(one["parity"][k].bitwiseXOR(other["parity"][k]))
    return flipped * (100 + percent) <= (one["n"] + other["n"]) * (100 - percent)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are alike enough."""
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for batch in text_slices(text_slices([part], "text_a"), "text_b"):
                sets, ids = {}, {}
                for name in "ab":
                    ids[name] = batch.column(name).to_numpy()
                    _, first = np.unique(ids[name], return_index=True)
                    found = shingle_sets(*text_buffer(batch.column(f"text_{name}").take(pa.array(first))), words)
                    sets |= dict(zip(ids[name][first].tolist(), found))
                keep = []
                for a, b in zip(ids["a"].tolist(), ids["b"].tolist()):
                    n, m = len(sets[a]), len(sets[b])
                    if 100 * min(n, m) < percent * max(n, m):
                        keep.append(False)
                        continue
                    both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    keep.append(100 * both >= percent * (n + m - both))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(work, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more.  ``component_id`` is the
    smallest id that links lead to.  ``kept`` marks the one document of each
    component that stays.  Null texts and texts without words are linked with
    nothing.  Rows without an id are kept, with a null component; rows that
    share an id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(_sketch(texts, words), "neardup")
    equal = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_sum", "set_mix")
             .agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"), F.min_by("bits", "doc_id").alias("bits"),
                  F.min_by(F.struct(F.col("n_shingles").alias("n"), "parity"), "doc_id").alias("whole")))
    classes = stored(equal, "neardup")

    member = classes.select("id", "bits", F.explode("bands").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    member = stored(member.join(shared, "bucket"), "neardup")
    # The document that shares most buckets with others is closest to the middle of its group.
    weight = member.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = member.join(weight, "id").groupBy("bucket").agg(F.max_by(F.struct("id", "bits"), F.struct("weight", "id")).alias("hub"))
    close = percent / 100 - MARGIN
    pairs = (member.join(hubs, "bucket").where(F.col("id") != F.col("hub.id"))
             .where(estimated_similarity(F.col("bits"), F.col("hub.bits")) >= close)
             .select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct())
    texts = stored(texts.join(member.select(F.col("id").alias("doc_id")).distinct(), "doc_id"), "neardup")
    links = stored(_confirmed(pairs, texts, words, percent), "neardup")

    # What is left: members of one bucket in different components.  All but the bucket's largest
    # component are held against everything else in it.
    roots = component_roots(links, lambda df: stored(df, "components"))
    member = stored(member.join(roots.withColumnRenamed("node", "id"), "id", "left")
                    .select("bucket", "id", "bits", F.coalesce("root", "id").alias("root")), "neardup")
    largest = (member.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket")
               .agg(F.max_by("root", F.struct("n", "root")).alias("most"), F.count("*").alias("roots")).where("roots > 1"))
    mixed_buckets = stored(member.join(largest, "bucket").join(classes.select("id", "whole"), "id"), "neardup")
    few = mixed_buckets.where("root <> most").select(
        "bucket", F.col("id").alias("a"), F.col("root").alias("root_a"), F.col("bits").alias("bits_a"), F.col("whole").alias("whole_a"))
    more = (few.join(mixed_buckets, "bucket").where("root_a <> root and (root = most or a < id)")
            .where((estimated_similarity(F.col("bits_a"), F.col("bits")) >= close) & _may_be_alike(F.col("whole_a"), F.col("whole"), percent)).select("a", F.col("id").alias("b")).distinct())
    links = links.unionByName(_confirmed(more, texts, words, percent))
    roots = component_roots(links, lambda df: stored(df, "components"))

    classes = classes.select("set_sum", "set_mix", "id").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "set_sum", "set_mix", F.coalesce("root", "id").alias("component"))
    found = sketches.select("doc_id", "n_shingles", "set_sum", "set_mix").join(classes, ["set_sum", "set_mix"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
