"""Aligning the tokens of two tokenizers that read the same text.

Both tokenizers say which part of a text each token comes from, one in
characters and one in bytes.  Those spans are the coarse cuts.  Tokens that
hold only part of a character share its span with their neighbours; they are
placed by the bytes that they decode to.  Where tokens of both sides end at the
same byte, a group ends.

No token of either tokenizer crosses a single space between two other
characters, so texts are aligned chunk by chunk, and chunks seen lately are
remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmstar.llm.common import Memory, stored, text_slices
from crmstar.llm.wordpiece import byte_of_letter

#: Bytes of text whose links are counted together, that are aligned at a time, and of new chunks that are encoded at a time.
BLOCK_BYTES, _SLICE, _JOINED = 4 << 20, 1 << 20, 1 << 16
_CUT = re.compile(r"(?<=\S) (?=\S)")
_LOW = (1 << 32) - 1
#: Groups, links (packed 64-bit pairs of ids) and token counts of a chunk; None if its bytes are not kept by a tokenizer.
Chunk = tuple[str, bytes, int] | None
_SIDE = 1 << 40


def token_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte after each token, from its span and the number of bytes that it decodes to.

    A span as long as its token is right.  The others belong to parts of
    characters and follow the last right one at their own sizes.
    """
    right = ends - starts == sizes
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(right, np.arange(len(sizes)), -1))
    moved = np.where(last >= 0, ends[last] - total[last], 0)
    return total + moved


class Aligner:
    """Two tokenizers: a byte-level one (A) and a sentencepiece model with byte fallback (B)."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as file:
            self.described = file.read()
        with open(pieces, "rb") as file:
            self.model = file.read()

    def __getstate__(self) -> dict:
        return {"described": self.described, "model": self.model}

    @cached_property
    def memory(self) -> Memory[Chunk]:
        """Set up once in each Python worker."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = tokenizers.Tokenizer.from_str(self.described)
        self.first.encode_special_tokens = True  # their strings in a text are plain text
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        letters = byte_of_letter()
        vocabulary = json.loads(self.described)["model"]["vocab"]
        self.bytes_a = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        #: Each id followed by a comma, a bar and a semicolon.
        self.written = [f"{i}{mark}" for i in range(max(*self.bytes_a, len(names)) + 1) for mark in ",|;"]
        if any(" " in n.decode(errors="ignore").lstrip(" ") for n in self.bytes_b):
            raise ValueError("the sentencepiece model has pieces that go beyond a word")
        return Memory(self._learn, lambda c: len(c[0]) + len(c[1]) + 180 if c else 0, most=128 << 20)

    def _learn(self, chunks: list[str]) -> dict[str, Chunk]:
        out: dict[str, Chunk] = {}
        joined, size = [], 0
        for chunk in chunks:
            if chunk != chunk.strip():  # a text's first or last one; its white space would join that of others
                out |= self._aligned([chunk])
                continue
            joined.append(chunk)
            size += len(chunk) + 1
            if size >= _JOINED:
                out |= self._aligned(joined)
                joined, size = [], 0
        return out | self._aligned(joined) if joined else out

    def _aligned(self, chunks: list[str]) -> dict[str, Chunk]:
        """Groups and links of chunks, encoded as one text."""
        text = " " + " ".join(chunks)
        data = text.encode()
        a = self.first.encode(text, add_special_tokens=False)
        b = [x for p in self.second.encode(text[1:], return_type="proto", num_threads=1).pieces for x in (p.id, p.begin, p.end)]
        parts_a, parts_b = [self.bytes_a[i] for i in a.ids], [self.bytes_b[i] for i in b[::3]]
        if b"".join(parts_a) != data or b"".join(parts_b) != data:
            if len(chunks) == 1:
                return {chunks[0]: None}
            half = len(chunks) // 2
            return self._aligned(chunks[:half]) | self._aligned(chunks[half:])
        ids_a, spans = np.array(a.ids), np.fromiter(chain.from_iterable(a.offsets), np.int64, 2 * len(parts_a)).reshape(-1, 2)
        if len(data) > len(text):  # characters to bytes
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            spans = np.append(0, np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)))[spans]
        ends_a = token_ends(spans[:, 0], spans[:, 1], np.array([*map(len, parts_a)]))
        ids_b, *spans = np.array(b).reshape(-1, 3).T
        spans = np.array(spans) + 1
        spans[0, 0] = 0  # the first piece has the space before the text
        ends_b = token_ends(*spans, np.array([*map(len, parts_b)]))

        ending = np.zeros(len(data) + 1, np.int8)  # at each byte: 1 if a token of A ends there, and 2 if one of B does
        ending[ends_a] = 1
        ending[ends_b] += 2
        ends = np.flatnonzero(ending)  # between two ends, one token of each side lies
        kind = ending[ends]
        ends_one, ends_other, ends_both = (kind & 1) > 0, kind > 1, kind == 3
        links = ids_a[np.cumsum(ends_one) - ends_one] << 32 | ids_b[np.cumsum(ends_other) - ends_other]
        group = np.cumsum(ends_both) - ends_both
        group = np.concatenate([group[ends_one], group[ends_other]])
        side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
        order = np.argsort(2 * group + side, kind="stable")
        group, side, ids = group[order], side[order], np.concatenate([ids_a, ids_b])[order]
        mark = np.where(np.diff(group, append=-1) != 0, 2, np.diff(side, append=0) != 0)
        written = [self.written[i] for i in (3 * ids + mark).tolist()]

        last = np.cumsum([1 + len(c.encode()) for c in chunks])  # each chunk with the space before it
        of_link = np.searchsorted(ends, last, side="right").tolist()
        of_token = np.searchsorted(ends[ends_both][group], last, side="right").tolist()
        n_a = np.diff(np.searchsorted(ends_a, last, side="right"), prepend=0).tolist()
        packed, out = links.tobytes(), {}
        for chunk, n, i, j, k, m in zip(chunks, n_a, [0, *of_link], of_link, [0, *of_token], of_token):
            out[chunk] = "".join(written[k:m])[:-1], packed[8 * i:8 * j], n + (m - k - n) * _SIDE
        return out

    def align(self, texts: list[str | None]) -> tuple[list[str], list[bytes], list[int], list[int]]:
        """Groups, links and the number of tokens of each side for each text."""
        split = [_CUT.split(t) if t else [] for t in texts]
        known = self.memory.recall(split)
        groups, links, n_a, n_b = [], [], [], []
        for chunks in split:
            found = [known[c] for c in chunks]
            if None in found:
                found = []
            groups.append(";".join([f[0] for f in found]))
            links.append(b"".join([f[1] for f in found]))
            tokens = sum([f[2] for f in found])
            n_a.append(tokens % _SIDE)
            n_b.append(tokens // _SIDE)
        return groups, links, n_a, n_b


_MADE = {"n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(), "n_links": T.LongType(), "groups": T.StringType(),
         "block": T.LongType(), "links": T.BinaryType(), "pairs": T.ArrayType(T.LongType()), "times": T.ArrayType(T.LongType())}


def align_tokens(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """``docs`` with aligned tokens in place of ``text``.

    ``groups`` has the token ids of both sides up to each common end, written
    as ``a1,a2|b1;a3|b2,b3``, and ``n_groups`` their number; ``n_a`` and ``n_b``
    count tokens, and ``n_links`` pairs of tokens that overlap.  Null and empty
    texts, and texts that a tokenizer does not keep byte by byte, have no
    tokens.  ``block``, ``links``, ``pairs`` and ``times`` are for
    :func:`count_links`: a block's first row has all its different id pairs and
    how often they are linked, and ``links`` are places in that list.  Other
    columns are kept; those with the name of a new column are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(aligner)
    kept = [c for c in docs.columns if c != "text" and c not in _MADE]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], "text")

    def aligned_block(batch: pa.RecordBatch, block: int) -> pa.RecordBatch:
        parts = [shared.value.align(part.column("text").to_pylist()) for part in text_slices(iter([batch]), most=_SLICE)]
        groups, links, n_a, n_b = (list(chain.from_iterable(x)) for x in zip(*parts))
        n_links = np.array([len(x) // 8 for x in links])
        pairs, place, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True, return_counts=True)
        packed, at = place.astype(np.int32).tobytes(), np.append(0, 4 * np.cumsum(n_links)).tolist()
        rest = [None] * (batch.num_rows - 1)
        made = [n_a, n_b, np.array(n_a) + np.array(n_b) - n_links, n_links, groups, np.full(batch.num_rows, block),
                [packed[i:j] for i, j in zip(at, at[1:])], [pairs, *rest], [times, *rest]]
        types = [*[pa.int64()] * 4, pa.string(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, made, types)], [*kept, *_MADE])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for n, batch in enumerate(text_slices(_larger(batches), most=BLOCK_BYTES)):
            yield aligned_block(batch, first + n)  # nothing of a block is kept while the next one is aligned

    return rows.mapInArrow(work, T.StructType([*rows.drop("text").schema, *[T.StructField(c, t) for c, t in _MADE.items()]]))


def _larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a block."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of the columns that only this needs.

    An id pair's count is how often it is linked in all documents.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` is how
    many of them have the highest count that their B id has with any A id.
    Every block sends each pair once, however often it occurs, and gets the
    pair's count back.  Wants the stored result of :func:`align_tokens`, whose
    blocks must not change while it runs.
    """
    kept = [c for c in aligned.columns if c not in ("block", "links", "pairs", "times", "n_best", "count_sum")]
    in_blocks = (aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair"))
                 .select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.times").alias("times")))
    counts = in_blocks.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.col("pair").bitwiseAND(_LOW))
    best = counts.groupBy("b").agg(F.max("count").alias("best"))
    counts = counts.join(best, "b").select("pair", "count", (F.col("count") == F.col("best")).alias("is_best"))
    answers = in_blocks.select("block", "place", "pair").join(counts, "pair").select(F.col("block").alias("to_block"), "place", "count", "is_best")
    docs = aligned.select(*[F.col(f"`{c}`") for c in kept], "block", "links")
    schema = T.StructType([*aligned.select(*[F.col(f"`{c}`") for c in kept]).schema, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def add_up(rows: pa.Table, found: pa.Table) -> pa.Table:
        place = found.column("place").to_numpy()
        count, is_best = np.zeros((2, len(place)), np.int64)
        count[place], is_best[place] = found.column("count").to_numpy(), found.column("is_best").to_numpy()
        sums = [(int(is_best[at].sum()), int(count[at].sum())) for at in (np.frombuffer(x, np.int32) for x in rows.column("links").to_pylist())]
        own = rows.select(kept)
        return own.append_column("n_best", pa.array([n for n, _ in sums], pa.int64())).append_column("count_sum", pa.array([n for _, n in sums], pa.int64()))

    return docs.groupBy("block").cogroup(answers.groupBy("to_block")).applyInArrow(add_up, schema)


def stored_alignment(aligned: DataFrame) -> DataFrame:
    """``aligned`` written to the shared store and read back, as :func:`count_links` wants it."""
    return stored(aligned, "alignment")
