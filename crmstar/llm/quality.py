"""Text quality with random Fourier features.

Some statistics describe a document: which kinds of characters it has, how
long its words are and how often they repeat.  Cosines of random projections of
the statistics approximate a Gaussian kernel, so that a linear fit on them
draws curved borders.  The fit needs only sums over rows: each partition adds
up its part of the normal equations.  Rows are dealt into folds, and each row
is scored by the equations without its own fold; an isotonic regression of the
labels on these scores turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmstar.llm.common import stored, text_buffer, text_slices

#: Kinds of bytes: small letters and all beyond ASCII, capitals, digits, spaces, line ends, marks of prose, other symbols.
_KINDS = 7
_KIND = np.full(256, 6, np.int64)
_KIND[[*range(97, 123), *range(128, 256)]] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[9, 11, 12, 32]] = 3
_KIND[[10, 13]] = 4
_KIND[[ord(c) for c in ".,;:'\"?()-"]] = 5
STATISTICS = _KINDS + 5


def statistics(column: pa.Array) -> np.ndarray:
    """A row of numbers for each text; null counts as empty."""
    data, bounds = text_buffer(column)
    lengths = np.diff(bounds)
    owner = np.repeat(np.arange(len(lengths)) * _KINDS, lengths)
    kinds = np.bincount(owner + _KIND[data], minlength=len(lengths) * _KINDS).reshape(-1, _KINDS)
    words = np.zeros((len(lengths), 3))
    for i, text in enumerate(column.to_pylist()):
        found = (text or "").split()
        words[i] = len(found), len(set(found)), sum(map(eq, found, found[1:]))
    n, different, again = words.T
    some = np.maximum(n, 1)
    return np.column_stack([
        np.sqrt(kinds / np.maximum(lengths, 1)[:, None]), np.log1p(lengths), np.log1p(lengths / some),
        np.log1p(different) / np.log1p(some), np.sqrt(again / some), np.sqrt((kinds[:, 5] + kinds[:, 6]) / some)])


class KernelModel:
    """Scores statistics; ``fit`` sets its numbers."""

    def __init__(self, width: int = 256, seed: int = 1):
        random = np.random.default_rng(seed)
        self.directions = random.normal(size=(STATISTICS, width)) / np.sqrt(STATISTICS)
        self.phases = random.uniform(0, 2 * np.pi, width)
        self.centre, self.spread = np.zeros(STATISTICS), np.ones(STATISTICS)
        self.weights = np.zeros(width + 1)
        self.steps, self.chances = np.zeros(1), np.full(1, 0.5)

    def features(self, numbers: np.ndarray) -> np.ndarray:
        """Cosine features of each row, and a constant; far outliers count as six deviations off."""
        usual = np.clip((numbers - self.centre) / self.spread, -6, 6)
        waves = np.cos(usual @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(numbers))])

    def probabilities(self, numbers: np.ndarray) -> np.ndarray:
        return np.interp(self.features(numbers) @ self.weights, self.steps, self.chances)


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("numbers").flatten().to_numpy().reshape(-1, STATISTICS)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000, folds: int = 4, ridge: float = 1e-3) -> KernelModel:
    """A model learned from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, label``: 0 or 1).

    At most ``sample`` labels, drawn by the hash of the id, are learned from;
    their documents are read whole.  Null ids and labels are ignored.  Without
    labels every score is 0.5, and with labels of one kind it is that label.
    """
    drawn = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    chosen = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(folds)).cast("int").alias("fold"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = pa.array(list(statistics(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("fold"), rows], ["label", "fold", "numbers"])

    known = stored(chosen.mapInArrow(measure, "label double, fold int, numbers array<double>").coalesce(8), "quality")
    model = KernelModel()
    totals = known.agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"),
                       *[f(F.col("numbers")[i]).alias(f"{f.__name__}{i}") for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]).first()
    if not totals["n"] or totals["low"] == totals["high"]:
        model.chances[:] = totals["low"] if totals["n"] else 0.5
        return model
    model.centre = np.array([totals[f"avg{i}"] for i in range(STATISTICS)])
    model.spread = np.maximum([totals[f"stddev_pop{i}"] for i in range(STATISTICS)], 1e-6)
    width = len(model.weights)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Both sides of this partition's normal equations, by fold."""
        sums = np.zeros((folds, width, width + 1))
        for batch in batches:
            x, fold = model.features(_numbers(batch)), batch.column("fold").to_numpy()
            both = np.column_stack([x, batch.column("label").to_numpy()])
            for k in range(folds):
                sums[k] += x[fold == k].T @ both[fold == k]
        yield pa.RecordBatch.from_arrays([pa.array([s.tobytes() for s in sums], pa.binary())], ["sums"])

    parts = known.mapInArrow(equations, "sums binary").collect()  # at most eight partitions
    sums = np.array([np.frombuffer(r["sums"]) for r in parts]).reshape(-1, folds, width, width + 1).sum(0)

    def solved(total: np.ndarray) -> np.ndarray:
        return np.linalg.solve(total[:, :-1] + ridge * max(total[-1, -2], 1.0) / width * np.eye(width), total[:, -1])

    model.weights = solved(sums.sum(0))
    apart = np.array([solved(sums.sum(0) - own) for own in sums])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (model.features(_numbers(batch)) * apart[batch.column("fold").to_numpy()]).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(raw)], ["label", "raw"])

    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(known.mapInArrow(score, "label double, raw double"))
    model.steps, model.chances = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def score_quality(docs: DataFrame, model: KernelModel) -> DataFrame:
    """``docs`` with ``score``, the chance that a text has label 1, in place of ``text``.

    Whole texts are measured; a null text counts as empty, and equal texts
    have equal scores.  Other columns are kept; one named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "score")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], "text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            chance = shared.value.probabilities(statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(chance)], [*kept, "score"])

    return rows.mapInArrow(work, T.StructType([*rows.drop("text").schema, T.StructField("score", T.DoubleType())]))
