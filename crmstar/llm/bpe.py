"""Byte-pair encoding with segment trees, and decoding.

The merge order of byte-pair encoding is "lowest rank first, leftmost first".
Each word has a segment tree over the ranks of its adjacent pairs: the root
names the next merge, and a merge changes three leaves and their ancestors.
The trees of thousands of words are rows of one array and advance together.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmstar.llm.common import Memory, text_slices
from crmstar.llm.wordpiece import byte_of_letter

_ID = struct.Struct("<I")
_NEVER = np.iinfo(np.int64).max
#: Array cells that one step of merging may take, and bytes of text that are encoded at a time.
_CELLS, _SLICE = 1 << 18, 1 << 20
#: White space as the vocabulary's own tokenizer knows it.
_SPACE = r"\t-\r \x85\xa0  -     　"


class WordBpe:
    """A tokenizer file with word ends: lower case, white space dropped, no decoder."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.tokens = {i: t for t, i in (vocabulary | self.special).items()}
        letters = sorted(byte_of_letter().items(), key=lambda x: x[1])
        self.inner = np.array([vocabulary[letter] for letter, _ in letters])
        self.final = np.array([vocabulary[letter + end] for letter, _ in letters])
        self.size = len(vocabulary)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges])
        self.made = np.array([vocabulary[a + b] for a, b in merges])
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or a number above all ranks."""
        wanted = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.rank[at], _NEVER)

    def _merge(self, symbols: np.ndarray) -> None:
        """Merge each row in place; -1 marks free cells, and the last cell of a row is free."""
        n, width = symbols.shape
        bits = width.bit_length() - 1
        after = np.tile(np.minimum(np.arange(1, width + 1), width - 1), (n, 1))
        before = np.tile(np.arange(-1, width - 1) % width, (n, 1))

        def keys(rows, at):
            ranks = self._ranks(symbols[rows, at], symbols[rows, after[rows, at]])
            return np.where(ranks == _NEVER, _NEVER, (ranks << bits) | at)

        tree = np.full((n, 2 * width), _NEVER)
        tree[:, width:] = keys(np.arange(n)[:, None], np.arange(width)[None, :])
        half = width // 2
        while half:
            tree[:, half:2 * half] = np.minimum(tree[:, 2 * half:4 * half:2], tree[:, 2 * half + 1:4 * half:2])
            half //= 2
        rows = np.flatnonzero(tree[:, 1] != _NEVER)
        while len(rows):
            best = tree[rows, 1]
            at = best & (width - 1)
            gone = after[rows, at]
            then, back = after[rows, gone], before[rows, at]
            symbols[rows, at], symbols[rows, gone] = self.made[best >> bits], -1
            after[rows, at], before[rows, then] = then, at
            changed = np.stack([gone, at, back])
            tree[rows, changed + width] = np.stack([np.full(len(rows), _NEVER), keys(rows, at), keys(rows, back)])
            node = (changed + width) >> 1
            while node[0, 0]:
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                node >>= 1
            rows = rows[tree[rows, 1] != _NEVER]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, given as UTF-8; ids are little-endian 32-bit integers."""
        out = [b""] * len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        widths = 1 << np.ceil(np.log2(lengths + 1)).astype(np.int64)  # above the length
        for width in np.unique(widths[lengths > 0]):
            alike = np.flatnonzero((widths == width) & (lengths > 0))
            step = max(1, _CELLS // int(width))
            for chosen in np.split(alike, range(step, len(alike), step)):
                n = lengths[chosen]
                data = np.frombuffer(b"".join(words[i] for i in chosen), np.uint8)
                symbols = np.full((len(chosen), int(width)), -1, np.int64)
                symbols[np.arange(width)[None, :] < n[:, None]] = self.inner[data]
                symbols[np.arange(len(chosen)), n - 1] = self.final[data[np.cumsum(n) - 1]]
                self._merge(symbols)
                left = symbols >= 0
                ids = symbols[left].astype("<u4").tobytes()
                ends = (4 * np.cumsum(left.sum(1))).tolist()
                for i, start, end in zip(chosen.tolist(), [0, *ends], ends):
                    out[i] = ids[start:end]
        return out

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' strings of each list; this kind of file names no decoder, so spaces part them."""
        texts = pa.array([self.tokens.get(i, "") for i in range(max(self.tokens) + 1)])
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, texts.take(ids.values)), " ")

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "encoder"}

    @cached_property
    def encoder(self) -> TextEncoder:
        """One for each Python worker; it goes with this object when the worker turns to other work."""
        return TextEncoder(self)


class TextEncoder:
    """Encodes texts by their white-space-free chunks and remembers recent chunks."""

    def __init__(self, bpe: WordBpe):
        self.bpe, self.memory = bpe, Memory(self._learned, lambda ids: len(ids) + 33)
        self.chunk = regex.compile(f"[^{_SPACE}]+")
        self.word = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
        self.special = regex.compile("(" + "|".join(map(regex.escape, bpe.special)) + ")") if bpe.special else None

    def _words(self, chunk: str) -> list[str | int]:
        """Words of a chunk in lower case; a special token's string gives its id."""
        parts = self.special.split(chunk) if self.special and "<|" in chunk else [chunk]
        out: list[str | int] = []
        for part in parts:
            if part in self.bpe.special:
                out.append(self.bpe.special[part])
            elif part:
                # A capital sigma always becomes the same small letter here, also at a word's end.
                out += self.word.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def _learned(self, chunks: list[str]) -> dict[str, bytes]:
        found = [self._words(c) for c in chunks]
        words = list({w for ws in found for w in ws if isinstance(w, str)})
        ids: dict[str | int, bytes] = dict(zip(words, self.bpe.encode_words([w.encode() for w in words])))
        ids |= {i: _ID.pack(i) for i in self.bpe.special.values()}
        return {chunk: ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws]) for chunk, ws in zip(chunks, found)}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed token ids of each text; null counts as empty."""
        split = [self.chunk.findall(t) if t and any("\x1c" <= c <= "\x1f" for c in set(t)) else (t or "").split() for t in texts]
        known = self.memory.recall(split)
        return [b"".join([known[c] for c in chunks]) for chunks in split]


def encode_documents(docs: DataFrame, bpe: WordBpe) -> DataFrame:
    """``docs`` with ``ids`` (little-endian 32-bit token ids) and ``decoded`` in place of ``text``.

    Whole texts are encoded.  A null or empty text has no ids and decodes to
    an empty text.  Other columns are kept; one named ``ids`` or ``decoded``
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    kept = [c for c in docs.columns if c not in ("text", "ids", "decoded")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=_SLICE):
            packed = shared.value.encoder.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<u4")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(packed, pa.binary()), shared.value.decode(ids)],
                                             [*kept, "ids", "decoded"])

    schema = T.StructType([*rows.drop("text").schema, T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(encode, schema)
