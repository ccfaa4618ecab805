"""Token counts by greedy longest match in linear time.

A trie of the vocabulary is turned into an automaton.  Where a text leaves
the trie, the failure link says where matching goes on, and a count computed
beforehand says how many tokens that settles.  So each byte costs one step,
and no token is ever built.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmstar.llm import automata
from crmstar.llm.common import text_buffer, text_slices

_SPACES = b"\t\n\v\f\r "


def byte_of_letter() -> dict[str, int]:
    """The letters by which byte-level vocabularies write each byte.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a byte-level tokenizer file; one that starts a word starts with a space."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special, letters = {t["content"] for t in described["added_tokens"]}, byte_of_letter()
    return sorted(bytes(map(letters.__getitem__, t)) for t in described["model"]["vocab"] if t not in special)


class LongestMatch:
    """The automaton; every single byte has to be a token, so that each text has a result."""

    def __init__(self, vocabulary: list[bytes]):
        missing = set(range(256)) - {t[0] for t in vocabulary if len(t) == 1}
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        children: list[dict[int, int]] = [{}]
        token = set()
        for entry in vocabulary:
            node = 0
            for byte in entry:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            token.add(node)
        size, count = len(children), 1 << automata.STATE_BITS
        self.between = size  # the state before a word
        table = np.zeros((size + 1, 256), np.int32)
        at_end = np.zeros(size, np.int32)  # tokens still to come when a word ends here
        level = list(children[0].values())
        table[0, list(children[0])] = level
        table[level] = table[0] + count  # each single byte is a token
        at_end[level] = 1
        while level:
            # A row says at first where each byte leads when the node is left by its failure link.
            left = []
            for node in level:
                bytes_on = list(children[node])
                left.append(table[node, bytes_on].tolist())
                table[node, bytes_on] = list(children[node].values())
            below = []
            for node, moves in zip(level, left):
                for child, move in zip(children[node].values(), moves):
                    # The link's target is no deeper than ``node``, so its row is complete.
                    to, settled = (0, 1) if child in token else (move & (count - 1), move >> automata.STATE_BITS)
                    table[child] = table[to] + settled * count
                    at_end[child] = at_end[to] + settled
                    below.append(child)
            level = below
        if at_end.max() > 127:
            raise ValueError("a step may settle over 127 tokens; the table has no room for that")
        space = children[0][32]
        table[self.between] = table[space]
        for byte in _SPACES:
            table[:size, byte] = self.between + at_end * count  # the word ends
            table[self.between, byte] = self.between
        self.table = table
        self.at_end = np.append(at_end, 0)

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Number of tokens of each text."""
        starts, owner = automata.segments(data, bounds)
        counts, last = automata.run(self.table, data, starts, np.append(starts[1:], len(data)), self.between)
        return np.bincount(owner, counts + self.at_end[last], len(bounds) - 1).astype(np.int64)


_matcher: tuple[list[bytes], LongestMatch] | None = None


def _matcher_for(vocabulary: list[bytes]) -> LongestMatch:
    """Built once in each Python worker."""
    global _matcher
    if _matcher is None or _matcher[0] is not vocabulary:
        _matcher = (vocabulary, LongestMatch(vocabulary))
    return _matcher[1]


def count_tokens(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``docs``.

    Words are runs without ASCII white space.  Each is matched with a space
    before it, so a token with a leading space starts a word and the others
    continue one; the longest token is taken again and again.  A null or
    empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher_for(shared.value)
        for batch in text_slices(batches):
            data, bounds = text_buffer(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(matcher.count(data, bounds))],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
