"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a sample of
labelled text.  A document is parsed from left to right into the longest
phrases that occur in the sample; a text needs few phrases in its own
language and many in another.  Phrases times the bits that point to one,
per byte of text, estimate the cross entropy, and the lowest wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmstar.llm import automata
from crmstar.llm.common import text_buffer, text_slices

UNKNOWN = "und"
#: Symbols: 0 stands for bytes that no sample holds, 1 parts the sampled texts.
_OTHER, _BREAK = 0, 1
_LETTER = r"\p{L}"


def sample_by_language(labelled: DataFrame, texts: int = 64, chars: int = 768) -> dict[str, str]:
    """At most ``texts`` different excerpts of ``chars`` characters for each language.

    ``labelled`` has ``text`` and ``lang``.  Texts are drawn by their hash, so
    a text with many copies is drawn once and every run draws the same ones.
    An excerpt starts anywhere in its text, also chosen by the hash, so that
    headers and footers that many texts share are not all that is learned.
    """
    start = F.pmod(F.xxhash64("text", F.lit("start")), F.greatest(F.char_length("text") - chars, F.lit(0)) + 1) + 1
    rows = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
            .select("lang", F.xxhash64("text").alias("pick"), F.lower(F.substring("text", start, F.lit(chars))).alias("part")))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("pick").alias("n")).collect()}
    if not sizes:
        return {}
    # Twice the wanted share, so that chance leaves enough; the surplus is cut below.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 2 * texts / max(n, 1)))])
    drawn = (rows.where(F.pmod("pick", F.lit(1_000_003)) / 1_000_003.0 < share[F.col("lang")])
             .groupBy("lang", "pick").agg(F.min("part").alias("part")))
    parts = defaultdict(list)
    for r in sorted(drawn.collect(), key=lambda r: (r["lang"], r["pick"])):
        parts[r["lang"]].append(r["part"])
    return {lang: "\n".join(found[:texts]) for lang, found in parts.items()}


def _suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and symbol not in moves[p]:
            moves[p][symbol] = new
            p = link[p]
        if p >= 0:
            q = moves[p][symbol]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(symbol) == q:
                    moves[p][symbol] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Counts, for texts in lower case, the phrases that they need in each language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        raw = {lang: np.frombuffer(samples[lang].encode(), np.uint8) for lang in self.languages}
        #: Digits, punctuation and white space say little about a language: all count as a space.
        plain = np.arange(256)
        plain[[b for b in range(128) if not chr(b).isalpha()]] = 32
        seen = sorted({int(plain[b]) for text in raw.values() for b in np.unique(text)})
        number = np.zeros(256, np.int64)
        number[seen] = np.arange(len(seen)) + 2
        self.symbols = number[plain]
        self.tables, self.bits = [], []
        for lang in self.languages:
            text = self.symbols[raw[lang]]
            text[raw[lang] == 10] = _BREAK
            self.tables.append(self._table(_suffix_automaton(text.tolist()), len(seen) + 2))
            self.bits.append(np.log2(len(text) + 2))

    @staticmethod
    def _table(moves: list[dict[int, int]], width: int) -> np.ndarray:
        """A symbol that cannot extend the phrase ends it and starts the next one."""
        begin = np.full(width, 2 << automata.STATE_BITS, np.int32)  # a phrase of its own, then a new start
        for symbol, state in moves[0].items():
            begin[symbol] = state | 1 << automata.STATE_BITS
        table = np.tile(begin, (len(moves), 1))
        table[0] -= 1 << automata.STATE_BITS  # nothing has to end there
        for state, row in enumerate(moves):
            for symbol, to in row.items():
                table[state, symbol] = to
        return table

    def entropies(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits per byte by text (row) and language (column)."""
        starts, owner = automata.segments(data, bounds)
        ends = np.append(starts[1:], len(data))
        first = np.append(True, np.diff(owner) > 0)[:len(owner)]
        last = np.append(first[1:], True)[:len(owner)]
        symbols = self.symbols[data]
        lengths = np.maximum(np.diff(bounds), 1)
        out = np.empty((len(lengths), len(self.languages)))
        for k, table in enumerate(self.tables):
            phrases, state = automata.run_on(table, symbols, starts, ends, first)
            out[:, k] = np.bincount(owner, phrases + (last & (state > 0)), len(lengths)) * self.bits[k] / lengths
        return out


def identify_language(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``samples`` is text by language (see :func:`sample_by_language`).  A null
    text, one without any letter, and every text when there are no samples
    give ``und`` with score 0.  ``score`` is the runner-up's entropy over the
    sum of both: 0.5 is a tie (which the first name in the alphabet wins), and
    1 means that only one language was learned.  Other columns are kept; one
    with the name of a new column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(CrossParser(samples))
    made = ["lang_pred", "score", "bits_per_byte"]
    kept = [c for c in docs.columns if c not in (*made, "_lower", "_known")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = shared.value
        for batch in text_slices(batches, "_lower"):
            known = batch.column("_known").to_numpy(zero_copy_only=False)
            names, score, least = np.full(len(known), UNKNOWN, object), np.zeros(len(known)), np.zeros(len(known))
            if parser.languages:
                bits = parser.entropies(*text_buffer(batch.column("_lower")))
                names = np.where(known, np.array(parser.languages, object)[bits.argmin(1)], UNKNOWN)
                two = np.sort(bits, 1)[:, :2]
                share = two[:, -1] / np.maximum(two.sum(1), 1e-12) if two.shape[1] > 1 else np.ones(len(known))
                score, least = np.where(known, share, 0.0), two[:, 0]
            unknown = ~known | (names == UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(least, mask=unknown)],
                [*kept, *made])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.lower("text").alias("_lower"),
                       F.coalesce(F.col("text").rlike(_LETTER), F.lit(False)).alias("_known"))
    schema = T.StructType([*rows.drop("_lower", "_known").schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("bits_per_byte", T.DoubleType())])
    return rows.mapInArrow(predict, schema)
