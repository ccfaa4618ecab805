"""Sharding by minimax contiguous partition.

Groups of equal texts are atoms that no cut may split.  They stand in the
order of their hash, and the shards are runs of that order.  The smallest
capacity for which greedy filling needs no more than the wanted number of
shards is found by binary search, and greedy filling at that capacity gives
the cuts.

The order is searched on the driver as a list of cells, each the total of a
range of hashes.  Only cells in which a cut can fall are opened further, down
to single groups, so the driver holds some ten thousand totals however many
texts there are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmstar.llm.common import stored

#: Bits of the hash that order the groups, and about how many cells are opened at once, as a power of two.
_KEY_BITS, _CELL_BITS = 60, 14


@dataclass(frozen=True)
class Cell:
    """Groups whose key lies in ``first .. last``."""

    first: int
    last: int
    size: int
    groups: int
    largest: int


class _Order:
    """Cells in order, with the sizes summed up to the end of each.

    A shard that would be full within a cell of several groups ends at a
    border between groups that the totals do not show.  ``fill`` can place
    the cut at the cell's start (``whole``, a real filling), where the shard is
    full (``latest``) or one largest group before that (``earliest``).  The
    true cut of greedy filling lies between the last two.
    """

    def __init__(self, cells: list[Cell]):
        self.cells, self.ends = cells, list(accumulate(c.size for c in cells))

    def fill(self, capacity: int, shards: int, cut: str) -> list[int] | None:
        """Summed sizes before shards 1, 2, ...; None if ``shards`` shards do not hold all."""
        at, cuts = 0, []
        while at + capacity < self.ends[-1]:
            full = at + capacity
            i = bisect_right(self.ends, full)
            start = self.ends[i] - self.cells[i].size
            if cut != "whole" and self.cells[i].groups > 1:
                start = full if cut == "latest" else max(start, full - self.cells[i].largest)
            if len(cuts) == shards - 1 or (start <= at and cut != "earliest"):
                return cuts if cut == "earliest" else None
            at = start
            cuts.append(at)
        return cuts

    def least(self, shards: int, cut: str, low: int) -> int:
        """Smallest capacity from ``low`` at which ``shards`` shards hold all."""
        high = self.ends[-1]
        while low < high:
            middle = (low + high) // 2
            if self.fill(middle, shards, cut) is None:
                low = middle + 1
            else:
                high = middle
        return low

    def unsettled(self, low: int, high: int, shards: int) -> list[range]:
        """Runs of cells within which greedy filling can cut at a capacity of ``low`` to ``high``."""
        early, late = self.fill(low, shards, "earliest"), self.fill(high, shards, "latest")
        runs: list[range] = []
        for a, b in zip(early, late + [self.ends[-1]] * len(early)):
            run = range(bisect_right(self.ends, a), bisect_left(self.ends, b) + 1)
            if not any(self.cells[i].groups > 1 for i in run):
                continue
            if runs and run.start <= runs[-1].stop:
                run = range(runs[-1].start, max(run.stop, runs.pop().stop))
            runs.append(run)
        return runs


def _opened(groups: DataFrame, ranges: list[tuple[int, int]], shift: int) -> list[Cell]:
    """Totals of the given ranges of keys, in cells of 2 ** ``shift`` keys."""
    inside = F.lit(False)
    for first, last in ranges:
        inside |= F.col("key").between(first, last)
    rows = (groups.where(inside).groupBy(F.shiftright("key", shift).alias("cell"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("groups"), F.max("size").alias("largest")).collect())
    return [Cell(r["cell"] << shift, (r["cell"] + 1 << shift) - 1, r["size"], r["groups"], r["largest"]) for r in rows]


def minimax_cuts(groups: DataFrame, shards: int, cell_bits: int = _CELL_BITS) -> tuple[list[int], int]:
    """First keys of shards 1, 2, ..., and the smallest capacity that any cuts allow.

    ``groups`` has one row for each distinct ``key`` (0 to 2^60 - 1) with its
    ``size``.
    """
    shift = _KEY_BITS - cell_bits
    cells = _opened(groups, [(0, (1 << _KEY_BITS) - 1)], shift)
    if not cells:
        return [], 0
    while True:
        order = _Order(sorted(cells, key=lambda c: c.first))
        cells = order.cells
        # The smallest capacity lies between these two: one assumes too much of the cells, the other is a real filling.
        low = order.least(shards, "latest", max(-(-order.ends[-1] // shards), max(c.largest for c in cells)))
        high = order.least(shards, "whole", low)
        runs = order.unsettled(low, high, shards)
        if not runs:
            return [cells[bisect_right(order.ends, at)].first for at in order.fill(high, shards, "whole")], high
        opening = {i for run in runs for i in run}
        shift = max(0, shift - max(1, cell_bits - len(opening).bit_length()))
        fresh = _opened(groups, [(cells[run[0]].first, cells[run[-1]].last) for run in runs], shift)
        cells = [c for i, c in enumerate(cells) if i not in opening] + fresh


def shard_documents(docs: DataFrame, shards: int = 8, bins: int = 64) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs``.

    ``size`` is the text's length in UTF-8 bytes plus one.  Rows with equal
    texts share a shard, and the largest shard is as small as the order of
    the texts allows.  ``slot`` numbers the rows of a shard from 0.  A null
    text counts as empty.  With fewer distinct texts than shards, the last
    shards stay empty.  Repeated rows each get a slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.shiftrightunsigned(F.xxhash64(text), 64 - _KEY_BITS).alias("key")), "sharding")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "sharding")
    cuts, _ = minimax_cuts(groups, shards)
    shard = F.lit(0)
    for cut in cuts:
        shard += (F.col("key") >= cut).cast("int")
    # Rows are numbered within bins of a shard, so that no task holds a whole shard.
    binned = rows.withColumn("shard", shard).withColumn("bin", F.pmod(F.xxhash64("doc_id"), F.lit(bins)).cast("int"))
    counts = binned.groupBy("shard", "bin").count().collect()  # at most shards * bins rows
    start, before = {}, dict.fromkeys(range(shards), 0)
    for r in sorted(counts, key=lambda r: (r["shard"], r["bin"])):
        start[r["shard"] * bins + r["bin"]] = before[r["shard"]]
        before[r["shard"]] += r["count"]
    offsets = F.array(*[F.lit(start.get(i, 0)).cast("long") for i in range(shards * bins)])
    order = Window.partitionBy("shard", "bin").orderBy("doc_id", "key")
    return (binned.withColumn("slot", F.row_number().over(order) - 1 + F.element_at(offsets, F.col("shard") * bins + F.col("bin") + 1))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
