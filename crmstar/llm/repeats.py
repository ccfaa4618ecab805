"""Removal of passages that repeat, by a depth-limited radix sort of suffixes.

A passage repeats if a window of 200 bytes occurs at two places.  Comparing
the suffixes at all places would move the corpus many times over, so suffixes
are sorted only at anchors: places whose first 40 bytes have the smallest hash
among all that one window can hold.  Equal windows have equal anchors, and
every window has one.

Anchors that occur once are dropped.  For the others, the bytes before and
after are ordered by most-significant-digit passes, no deeper than a window
reaches.  Windows around an anchor are equal exactly if they fall into the
same group on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmstar.llm.common import mixed, text_buffer, text_slices

#: Bytes of the hashed start of an anchor, and anchors whose surroundings are sorted at a time.
SEED = 40
_CHUNK = 1 << 15
_random = np.random.default_rng(20240202)
_BYTES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_LAST = np.uint64((1 << 64) - 1)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, x, np.uint64)), dtype=np.uint64)
                 for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def _sliding(values: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """``best`` of each run of ``width`` values, by its first place."""
    n = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, fill, np.uint64)).reshape(-1, width)
    ahead = best.accumulate(blocks, 1).ravel()
    back = best.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return best(back[:n], ahead[width - 1:width - 1 + n])


def anchors(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors in ``data``, and their hashes; texts shorter than a window have none."""
    if len(data) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = _powers(1 << (len(data)).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * up[:len(data)], dtype=np.uint64))
    n = len(data) - SEED + 1
    hashes = mixed((sums[SEED:] - sums[:-SEED]) * down[:n]) >> np.uint64(1)
    reach = window - SEED + 1
    least = _sliding(hashes, reach, np.minimum, _LAST)
    # Windows that cross into the next text do not count.
    ends = np.repeat(bounds[1:], np.diff(bounds))[:len(least)]
    least = np.where(np.arange(len(least)) + window <= ends, least, np.uint64(0))
    # A place is an anchor if it is the least of some window: the greatest of these minima is its own.
    edge = np.zeros(reach - 1, np.uint64)
    greatest = _sliding(np.concatenate([edge, least, edge]), reach, np.maximum, 0)[:n]
    places = np.flatnonzero((greatest == hashes) & (greatest > 0))
    return places, hashes[places]


def _grouped(texts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by group and text, and how many bytes each shares with the row before.

    Most-significant-digit radix sort: a digit is eight bytes, and a pass
    orders only rows that are still equal to another one.
    """
    n, width = texts.shape
    digits = np.zeros((n, -(-width // 8) * 8), np.uint8)
    digits[:, :width] = texts
    digits = digits.view(">u8")
    order = np.argsort(group, kind="stable")
    label = np.cumsum(np.append(0, np.diff(group[order]) != 0))  # of each place in the order
    open_ = np.arange(n)
    for k in range(digits.shape[1]):
        again = np.append(False, label[open_][1:] == label[open_][:-1])
        open_ = open_[again | np.append(again[1:], False)] if len(open_) else open_
        if not len(open_):
            break
        digit = digits[order[open_], k].astype(np.uint64)
        by = np.lexsort((digit, label[open_]))
        order[open_] = order[open_][by]
        digit, old = digit[by], label[open_]
        first = np.append(True, (old[1:] != old[:-1]) | (digit[1:] != digit[:-1]))
        label[open_] = open_[np.maximum.accumulate(np.where(first, np.arange(len(open_)), 0))]
        # labels stay those of places, so that they rise with the order
    rows = texts[order]
    differs = np.ones((n, width + 1), bool)
    differs[1:, :width] = rows[1:] != rows[:-1]
    shared = differs.argmax(1)
    shared[np.append(True, np.diff(group[order]) != 0)] = -1
    return order, shared


def repeated_reach(group: np.ndarray, before: np.ndarray, after: np.ndarray, room_before: np.ndarray,
                   room_after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most and fewest bytes by which a repeated window starts before each anchor; -1 if none repeats.

    ``before`` holds the bytes before each anchor, nearest first, and
    ``after`` its own bytes and those that follow; the rooms say how many of
    them belong to the text.
    """
    n, most = before.shape
    sides = []
    for texts in (before, after):
        order, shared = _grouped(texts, group)
        sides.append((order, shared))
    far, near = np.full(n, -1), np.full(n, -1)
    label = np.empty((2, n), np.int64)
    for start in range(most + 1):
        length = SEED + most - start
        fits = np.flatnonzero((room_before >= start) & (room_after >= length))
        for side, depth in ((0, start), (1, length)):
            order, shared = sides[side]
            label[side, order] = np.cumsum(shared < depth)
        key = label[0, fits] * (n + 1) + label[1, fits]
        by = np.argsort(key)
        same = np.append(False, np.diff(key[by]) == 0) if len(key) else np.zeros(0, bool)
        found = fits[by[same | np.append(same[1:], False)]] if len(key) else fits
        far[found] = start
        near[found] = np.where(near[found] < 0, start, near[found])
    return far, near


def _surroundings(data: np.ndarray, bounds: np.ndarray, owner: np.ndarray, places: np.ndarray, window: int):
    """Bytes before (nearest first) and from each place on, zeros outside the text, and both rooms."""
    most = window - SEED
    at_before = places[:, None] - 1 - np.arange(most)
    at_after = places[:, None] + np.arange(window)
    start, end = bounds[owner], bounds[owner + 1]
    before = np.where(at_before >= start[:, None], data[np.maximum(at_before, 0)], 0).astype(np.uint8)
    after = np.where(at_after < end[:, None], data[np.minimum(at_after, len(data) - 1)], 0).astype(np.uint8)
    return before, after, np.minimum(places - start, most), np.minimum(end - places, window)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """``id, tag, start, end``: bytes of each text that lie in windows which occur elsewhere.

    ``texts`` has ``id`` and ``tag``, which name a text together, and ``text``.
    """
    most = window - SEED

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=1 << 21):
            data, bounds = text_buffer(batch.column("text"))
            places, hashes = anchors(data, bounds, window)
            owner = np.searchsorted(bounds, places, side="right") - 1
            take = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column("id").take(take), batch.column("tag").take(take), pa.array((places - bounds[owner]).astype(np.int32))],
                ["anchor", "id", "tag", "at"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each anchor; equal surroundings within a batch settle each other and send one."""
        for batch in text_slices(batches, most=1 << 20):
            data, bounds = text_buffer(batch.column("text"))
            lists = [np.unique(x) for x in batch.column("at").to_pylist()]
            every = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            places = np.concatenate(lists) + bounds[every]
            for low in range(0, len(places), _CHUNK):
                place, owner = places[low:low + _CHUNK], every[low:low + _CHUNK]
                before, after, room_before, room_after = _surroundings(data, bounds, owner, place, window)
                both = np.hstack([before, after])
                rooms = room_before * (window + 1) + room_after
                whole = _hash_rows(both, rooms)
                _, first, same, count = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
                settled = count[same] > 1
                sent = np.zeros(len(place), bool)
                sent[first] = True
                anchor = _hash_rows(after[:, :SEED], np.zeros(len(place), np.int64))
                # A settled anchor's span reaches as far as its windows do.
                start = np.where(settled, place - room_before, -1) - np.where(settled, bounds[owner], 0)
                end = np.where(settled, place + room_after - bounds[owner], -1)
                keep = sent | settled
                take = pa.array(owner[keep])
                bytes_sent = _packed(both)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(sent, anchor, mixed(whole)).view(np.int64)[keep]), batch.column("id").take(take), batch.column("tag").take(take),
                     pa.array((place - bounds[owner])[keep].astype(np.int32)), pa.array(rooms[keep].astype(np.int32)),
                     pa.array(start[keep].astype(np.int32)), pa.array(end[keep].astype(np.int32)),
                     bytes_sent.filter(pa.array(keep)) if sent.all() else _only(bytes_sent, sent).filter(pa.array(keep))],
                    ["anchor", "id", "tag", "at", "rooms", "start", "end", "bytes"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by anchor; whole groups are sorted, many at a time."""
        waiting: list[pa.RecordBatch] = []

        def solved(table: pa.Table) -> pa.RecordBatch:
            batch = table.combine_chunks()
            number = lambda name: batch.column(name).to_numpy()
            start, end = number("start").copy(), number("end").copy()
            sent = np.flatnonzero(batch.column("bytes").is_valid().to_numpy())
            if len(sent):
                data = text_buffer(batch.column("bytes").combine_chunks().take(pa.array(sent)).cast(pa.large_binary()).view(pa.large_string()))[0]
                both = data.reshape(-1, most + window)
                rooms, at = number("rooms")[sent], number("at")[sent]
                far, near = repeated_reach(number("anchor")[sent], both[:, :most], both[:, most:], rooms // (window + 1), rooms % (window + 1))
                found = far >= 0
                new_start, new_end = at - far, at - near + window
                known = end[sent] >= 0
                start[sent] = np.where(found, np.where(known, np.minimum(start[sent], new_start), new_start), start[sent])
                end[sent] = np.where(found, np.maximum(end[sent], new_end), end[sent])
            out = pa.table([batch.column("id"), batch.column("tag"), pa.array(start), pa.array(end)], ["id", "tag", "start", "end"])
            return out.filter(pa.array(end >= 0)).combine_chunks()

        def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
            yield from solved(table).to_batches()

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= _CHUNK:
                table = pa.Table.from_batches(waiting)
                keys = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
                if whole:
                    yield from settle(table.slice(0, whole))
                waiting = table.slice(whole).combine_chunks().to_batches()
        if waiting:
            yield from settle(pa.Table.from_batches(waiting))

    found = texts.mapInArrow(find, "anchor long, id long, tag int, at int")
    repeated = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    lists = found.join(repeated, "anchor").groupBy("id", "tag").agg(F.collect_list("at").alias("at"))
    around = texts.join(lists, ["id", "tag"]).mapInArrow(
        surround, "anchor long, id long, tag int, at int, rooms int, start int, end int, bytes binary")
    return around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, "id long, tag int, start int, end int")


def _hash_rows(rows: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """64-bit hash of each row of bytes and its extra number."""
    powers = _powers(1 << 10)[0][:rows.shape[1]]
    return mixed((_BYTES[rows] * powers).sum(1, dtype=np.uint64) + extra.astype(np.uint64) * np.uint64(_BASE))


def _only(values: pa.Array, wanted: np.ndarray) -> pa.Array:
    """Null where not wanted."""
    return pa.compute.if_else(pa.array(wanted), values, pa.scalar(None, values.type))


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """``doc_id, text, n_bytes, n_removed, n_spans`` with repeated passages cut out of ``text``.

    Each byte goes that lies in a string of ``window`` bytes which also starts
    elsewhere, in the same document or another one; no copy stays.  ``text``
    is binary, for a cut may fall into a character.  Null texts count as
    empty.  Rows with equal texts count as two places, repeated rows too.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("id", F.hash("text").alias("tag"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, bounds = text_buffer(batch.column("text"))
            spans = batch.column("spans").to_pylist()
            kept, removed, runs = [], [], []
            for k, found in enumerate(spans):
                text, out, at, n = data[bounds[k]:bounds[k + 1]].tobytes(), [], 0, 0
                last = -1
                for span in sorted((s["start"], s["end"]) for s in found or ()):
                    if span[0] > last:
                        out.append(text[at:span[0]])
                        n += 1
                    last = at = max(last, span[1])
                out.append(text[at:])
                kept.append(b"".join(out))
                removed.append(len(text) - len(kept[-1]))
                runs.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["id", "text", "n_bytes", "n_removed", "n_spans"])

    spans = repeated_spans(texts, window).groupBy("id", "tag").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    done = texts.join(spans, ["id", "tag"], "left").select("id", "text", "spans").mapInArrow(
        cut, "id long, text binary, n_bytes long, n_removed long, n_spans long")
    return done.withColumnRenamed("id", "doc_id").withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))
