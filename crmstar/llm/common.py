"""Helpers shared by the corpus operators: stored steps and text buffers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crmstar.session import shared_dir

Value = TypeVar("Value")
#: Bytes of text that one task turns into arrays at a time.
SLICE_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared store and read back.

    Cuts the lineage: a lost executor costs the tasks that it ran, not the
    steps before this one.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/crmstar/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and the last ends.

    A null text counts as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(bounds) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_buffer(batch.column(column))[1][1:]
        row = 0
        while row < batch.num_rows:
            done = ends[row - 1] if row else 0
            upto = max(row + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(row, upto - row)
            row = upto


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers with every output bit depending on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Memory(Generic[Value]):
    """Remembers what ``learn`` gives for strings, within about ``most`` bytes.

    Strings used since the last turn are in ``recent``, those of the turn before
    in ``older``; when ``recent`` holds half of ``most`` bytes, the older ones go.
    ``weigh`` gives the bytes of a string's value.
    """

    def __init__(self, learn: Callable[[list[str]], dict[str, Value]], weigh: Callable[[Value], int], most: int = 48 << 20):
        self.learn, self.weigh, self.most, self.size = learn, weigh, most, 0
        self.recent: dict[str, Value] = {}
        self.older: dict[str, Value] = {}

    def recall(self, used: Iterable[Iterable[str]]) -> dict[str, Value]:
        """A mapping that has the values of all strings used."""
        new = set().union(*used).difference(self.recent)
        found = {s: self.older[s] for s in new if s in self.older}
        found |= self.learn(sorted(new.difference(found)))
        recent = self.recent
        recent |= found
        self.size += sum(len(s) + self.weigh(v) + 150 for s, v in found.items())
        if self.size > self.most // 2:
            self.older, self.recent, self.size = recent, {}, 0
        return recent
