"""A quality score from document statistics: regularised quadratic discriminant analysis.

Each text becomes a short vector of statistics, transformed so that good text lies
close to a normal distribution.  Training takes one distributed aggregate: the
count, mean and scatter of each class.  Every class covariance is shrunk towards
the pooled one and towards its own average variance, so it can be inverted with few
examples; its Cholesky factor is kept in the model.  A text's score is the
posterior of the good class, from the two Mahalanobis log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from salesmart.llm.words import LOWER, map_texts, split_words

#: Order of the values in a statistics vector.
STATISTICS = (
    "words", "distinct words", "word repeats the one before", "word length",
    "capitals", "full stops and commas", "other symbols", "digits", "line breaks",
)

_KINDS = np.zeros(256, np.int8)
_KINDS[[b for b in range(33, 127)]] = 3
_KINDS[65:91] = 1
_KINDS[97:123] = 0
_KINDS[[ord(c) for c in ".,"]] = 2
_KINDS[48:58] = 4
_KINDS[10] = 5


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` per text; NULL counts as empty."""
    bounds, words = split_words(texts, LOWER)
    counts = np.diff(bounds)
    codes = words.indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    pairs = np.unique(owner * (len(words.dictionary) + 1) + codes)
    distinct = np.bincount(pairs // (len(words.dictionary) + 1), minlength=len(counts))
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[again], minlength=len(counts))
    lengths = pc.utf8_length(words.dictionary).to_numpy(zero_copy_only=False)
    letters = np.bincount(owner, weights=lengths[codes], minlength=len(counts))
    kinds = np.zeros((len(counts), 6))
    for n, text in enumerate(texts.to_pylist()):
        if text:
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            kinds[n] = np.bincount(_KINDS[data], minlength=6)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (whole + 10.0))

    return np.column_stack([
        np.log1p(counts), np.log1p(distinct), share(repeats, counts),
        np.log((letters + 5.0) / (counts + 1.0)), share(kinds[:, 1], letters),
        share(kinds[:, 2], counts), share(kinds[:, 3], counts), share(kinds[:, 4], letters),
        share(kinds[:, 5], counts),
    ])


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``statistics`` in place of ``text``."""
    kept = [c for c in documents.columns if c not in (text, "statistics")]
    source = documents.select(*kept, F.col(text).cast("string"))
    fields = [source.schema[c] for c in kept]
    schema = StructType([*fields, StructField("statistics", ArrayType(DoubleType(), False))])

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = text_statistics(batch.column(len(kept)))
        offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
        column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
        columns = [batch.column(i) for i in range(len(kept))]
        return pa.RecordBatch.from_arrays([*columns, column], [*kept, "statistics"])

    return map_texts(source, text, schema, describe)


@dataclass(frozen=True)
class QualityModel:
    """Per class (bad, good): prior, mean, and the inverse Cholesky factor of the covariance."""

    priors: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The probability, from 0 to 1, that each row is of the good class."""
        if self.priors.min() == 0:
            return np.full(len(statistics), self.priors[1])
        logs = []
        for prior, mean, whitener in zip(self.priors, self.means, self.whiteners):
            distance = (((statistics - mean) @ whitener.T) ** 2).sum(axis=1)
            logs.append(np.log(prior) + np.log(np.diag(whitener)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


#: Weights of the pooled covariance to choose from, and parts to choose with.
POOLINGS = (0.1, 0.3, 0.6)
FOLDS = 5


@dataclass
class Sums:
    """What a model is fitted from, per class: count, sums and sums of products."""

    counts: np.ndarray
    totals: np.ndarray
    products: np.ndarray

    def __sub__(self, part: Sums) -> Sums:
        return Sums(
            self.counts - part.counts, self.totals - part.totals, self.products - part.products
        )

    def fit(self, pooling: float, rounding: float) -> QualityModel:
        """The model whose class covariances lean towards the pooled one and towards a sphere."""
        if self.counts.min() == 0:
            whole = self.counts.sum()
            priors = self.counts / whole if whole else np.array([0.0, 0.5])
            return QualityModel(priors, self.totals, self.products)
        means = self.totals / self.counts[:, None]
        outer = means[:, :, None] * means[:, None, :]
        scatters = self.products - self.counts[:, None, None] * outer
        pooled = scatters.sum(axis=0) / self.counts.sum()
        whiteners = []
        for scatter, count in zip(scatters, self.counts):
            covariance = (1 - pooling) * scatter / count + pooling * pooled
            sphere = np.eye(len(pooled)) * (np.trace(covariance) / len(pooled) + 1e-6)
            factor = np.linalg.cholesky((1 - rounding) * covariance + rounding * sphere)
            whiteners.append(np.linalg.inv(factor))
        return QualityModel(self.counts / self.counts.sum(), means, np.array(whiteners))


def fit_quality(
    examples: DataFrame, label: str = "quality", pooling: float | None = None, rounding: float = 0.02
) -> QualityModel:
    """Learn from rows of ``statistics`` with a ``label`` of 0 (bad) or 1 (good).

    ``pooling`` is the weight of the pooled covariance in each class's, and
    ``rounding`` that of a sphere of the same average variance.  Without ``pooling``, the one of
    ``POOLINGS`` is taken that predicts best what it was not fitted to: each of ``FOLDS``
    parts of the examples is scored by a model of the others.  Other labels are
    ignored.  With a class missing, every score is the share of good examples,
    or 0.5 without any.
    """
    rows = examples.where(F.col(label).isin(0, 1)).select(
        "statistics", F.col(label).cast("int").alias("class"),
        F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).cast("int").alias("fold"),
    )
    parts = _fold_sums(rows)
    whole = Sums(*[sum(getattr(p, f) for p in parts) for f in ("counts", "totals", "products")])
    if pooling is None:
        models = [[(whole - part).fit(weight, rounding) for part in parts] for weight in POOLINGS]
        pooling = POOLINGS[int(np.argmin(_losses(rows, models)))] if whole.counts.min() else POOLINGS[0]
    return whole.fit(pooling, rounding)


def _fold_sums(rows: DataFrame) -> list[Sums]:
    """The sums of every fold; Spark adds them up, at most one row per fold and class."""
    size = len(STATISTICS)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    value = F.col("statistics")
    parts = [Sums(np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))) for _ in range(FOLDS)]
    summed = rows.groupBy("fold", "class").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(value[i]) for i in range(size)]).alias("totals"),
        F.array(*[F.sum(value[i] * value[j]) for i, j in upper]).alias("products"),
    )
    for row in summed.collect():
        part, k = parts[row["fold"]], row["class"]
        part.counts[k], part.totals[k] = row["n"], row["totals"]
        for (i, j), total in zip(upper, row["products"]):
            part.products[k, i, j] = part.products[k, j, i] = total
    return parts


def _losses(rows: DataFrame, models: list[list[QualityModel]]) -> np.ndarray:
    """The log loss of each row of ``models``, where fold n is scored by its n-th model."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(models))
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().reshape(-1, len(STATISTICS))
            good, folds = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for fold in np.unique(folds):
                here = folds == fold
                for n, by_fold in enumerate(models):
                    scores = by_fold[fold].score(values[here])
                    right = np.where(good[here] == 1, scores, 1 - scores)
                    losses[n] -= np.log(np.maximum(right, 1e-12)).sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(models))), pa.array(losses)], ["n", "loss"])

    total = rows.mapInArrow(score, "n long, loss double").groupBy("n").agg(F.sum("loss").alias("loss"))
    losses = np.zeros(len(models))
    for row in total.collect():
        losses[row["n"]] = row["loss"]
    return losses


def score_statistics(described: DataFrame, model: QualityModel) -> DataFrame:
    """``described`` with ``score`` in place of ``statistics``."""
    kept = [c for c in described.columns if c not in ("statistics", "score")]
    fields = [described.schema[c] for c in kept]
    schema = StructType([*fields, StructField("score", DoubleType())])

    def score(batches):
        for batch in batches:
            values = batch.column(len(kept)).flatten().to_numpy()
            scores = model.score(values.reshape(-1, len(STATISTICS)))
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores)], [*kept, "score"])

    return described.select(*kept, "statistics").mapInArrow(score, schema)


def keep_good(
    documents: DataFrame, model: QualityModel, least: float = 0.3, text: str = "text"
) -> DataFrame:
    """The rows of ``documents`` whose text scores ``least`` or more, unchanged."""
    at = documents.columns.index(text)

    def good(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(model.score(text_statistics(batch.column(at))) >= least))

    return map_texts(documents, text, StructType(documents.schema.fields), good)
