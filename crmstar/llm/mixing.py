"""Mixing documents to target weights with soft domain membership.

A classifier learned from a labelled table gives each document a probability
for every domain.  A document's rate says how often it is to be used.  Rates
start at 1 and are moved by projected-gradient least squares until the
domains' expected tokens (rate times tokens times probability, summed) match
their targets.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmstar.llm.common import stored


class DomainModel:
    """A classifier of texts; without labels of two domains, each text belongs to all domains alike."""

    def __init__(self, docs: DataFrame, labels: DataFrame, domains: list[str], sample: int = 8000, features: int = 1 << 15):
        """``labels`` has ``doc_id`` and ``domain``; at most ``sample`` of them, drawn by the hash of the id, are learned from."""
        self.domains = domains
        self.split = Tokenizer(inputCol="_text", outputCol="_words")
        self.count = HashingTF(inputCol="_words", outputCol="_features", numFeatures=features, binary=True)
        number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
        drawn = (labels.select("doc_id", number.cast("double").alias("_label")).where("doc_id is not null and _label >= 0")
                 .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(sample))
        known = stored(self._counted(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")).select("_label", "_features").coalesce(8), "mixing")
        self.model = None
        if known.select("_label").distinct().count() > 1:
            learner = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=20, labelCol="_label", featuresCol="_features",
                                         rawPredictionCol="_raw", probabilityCol="_chance", predictionCol="_best")
            self.model = learner.fit(known)

    def _counted(self, docs: DataFrame) -> DataFrame:
        return self.count.transform(self.split.transform(docs.withColumn("_text", F.coalesce("text", F.lit("")))))

    def memberships(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``tokens`` (words) and ``posterior``, the chance of each domain in order."""
        rows, n = self._counted(docs), len(self.domains)
        posterior = F.array_repeat(F.lit(1 / n), n)
        if self.model is not None:
            rows = self.model.transform(rows)
            # The model has no chance for the last domains if none of their labels was drawn.
            posterior = F.concat(vector_to_array("_chance"), F.array_repeat(F.lit(0.0), n - self.model.numClasses))
        kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("tokens", "posterior")]
        return rows.select(*kept, F.size(F.filter("_words", lambda w: w != "")).cast("long").alias("tokens"), posterior.alias("posterior"))


def _rate(steps: list[list[float]]) -> Column:
    """Rate after all steps; each moves it along the posterior and never below 0."""
    if not steps:
        return F.lit(1.0)
    pulls = F.array(*[F.array(*map(F.lit, s)) for s in steps])
    dot = lambda step: sum((F.col("posterior")[k] * step[k] for k in range(1, len(steps[0]))), F.col("posterior")[0] * step[0])
    return F.aggregate(pulls, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - dot(step)))


def fit_rates(members: DataFrame, targets: dict[str, float], rounds: int = 40, close: float = 0.001) -> Column:
    """The rate of a document as an expression of its ``posterior``.

    ``members`` has ``tokens`` and ``posterior`` in the order of ``targets``,
    whose weights are shares of all tokens.  Each domain's error counts
    relative to its size, for which a step of 1 is safe.  Ends once every domain
    is within ``close`` of its share, when a step brings next to nothing, or
    after ``rounds`` steps.
    """
    names, weight = list(targets), sum(targets.values()) or 1.0
    steps: list[list[float]] = []
    sizes: list[float] = []
    left = float("inf")
    while len(steps) < rounds:
        rated = members.select("tokens", "posterior", _rate(steps).alias("rate"))
        sums = [float(s or 0.0) for s in rated.agg(*[F.sum(F.col("tokens") * F.col("posterior")[k] * F.col("rate")) for k in range(len(names))]).first()]
        sizes = sizes or sums
        off = [s - sum(sizes) * targets[n] / weight for s, n in zip(sums, names)]
        if max(map(abs, off)) <= close * sum(sizes):
            break
        error = [o / size if size else 0.0 for o, size in zip(off, sizes)]
        # Each step lowers this sum of squares unless the targets are out of reach.
        last, left = left, sum(e * e * size for e, size in zip(error, sizes))
        if left > 0.999 * last:
            break
        steps.append(error)
    return _rate(steps)


def with_copies(members: DataFrame, rate: Column) -> DataFrame:
    """``members`` with ``rate`` and ``copies``: the rate rounded up or down by the id's hash, so that it is right on average."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return members.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def quality_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from the columns ``quality`` and ``toxic``: toxic, weak or good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "weak").when(F.col("quality") == 1, "good").alias("domain"))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``doc_id, tokens, posterior, rate, copies`` for each row of ``docs``.

    Null and empty texts have no tokens and the classifier's posterior for an
    empty text.  Domains are those of ``targets``; other labels are ignored.
    """
    members = stored(DomainModel(docs, labels, list(targets)).memberships(docs.select("doc_id", "text")).drop("text"), "mixing")
    return with_copies(members, fit_rates(members, targets))


def mixed_corpus(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` in the target mixture: each row as often as its rate says, with its own columns."""
    model = DomainModel(docs, labels, list(targets))
    members = stored(model.memberships(docs.select("text")).drop("text"), "mixing")
    rated = with_copies(model.memberships(docs), fit_rates(members, targets))
    # Repeating drops rows with no copies, too; a filter would run the classifier again for its condition.
    return rated.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*[F.col(f"`{c}`") for c in docs.columns])
