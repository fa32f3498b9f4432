"""Text quality as a linear model over n-gram indicators scaled by how they split the classes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skuline.llm.arrow_columns import with_arrow_column
from skuline.llm.linear import Rows, fit_hinge, fit_sigmoid
from skuline.llm.text_grams import byte_grams

BITS = 16
SIZES = (1, 2, 3, 4)


def _present(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-gram buckets of each whole text."""
    seen = np.zeros(1 << BITS, bool)
    for grams in byte_grams(column, SIZES, BITS, repeats=True):
        seen[grams] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found


@dataclass
class QualityModel:
    """``ratio`` is each n-gram's log-count ratio between the classes, ``weights`` the hinge model
    over indicators scaled by it; slope and shift turn its margin into a score."""

    ratio: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, column: pa.Array) -> np.ndarray:
        gain, square = self.ratio * self.weights, self.ratio**2
        margins = [gain[g].sum() / max(1e-9, square[g].sum()) ** 0.5 + self.bias for g in _present(column)]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.array(margins) + self.shift, -30, 30)))


def labelled_sample(labelled: DataFrame, label: str, max_per_class: int) -> DataFrame:
    """Up to ``max_per_class`` rows of each label value, those whose ``doc_id`` hashes lowest.

    The rows are read twice, however many values there are: once to count each value, then to take the share of
    hashes that holds about twice as many rows as wanted. Only these are ranked."""
    place = F.xxhash64("doc_id")
    counts = labelled.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("__value")).agg(F.count("*").alias("__n"))
    low = place / F.lit(2.0**64) + 0.5 <= 2 * max_per_class / F.col("__n")
    few = labelled.join(F.broadcast(counts), F.col(label) == F.col("__value")).where(low)
    rank = F.row_number().over(Window.partitionBy(label).orderBy(place, "doc_id"))
    return few.withColumn("__rank", rank).where(F.col("__rank") <= max_per_class).select(*labelled.columns)


def fit(documents: DataFrame, labels: DataFrame, max_per_class: int = 2000) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) joined to ``documents`` (doc_id, text).

    The model is fitted on a bounded sample: at most ``max_per_class`` labelled documents of each
    class, chosen by a hash of their id. Rows without a label or a document teach nothing.
    With one class only, or no labels at all, every text scores 0.5 (as good as unknown)."""
    sample = labelled_sample(labels.select("doc_id", F.col("quality").cast("int").alias("quality")), "quality", max_per_class)
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [g.astype("<u2").tobytes() for g in _present(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(packed, pa.binary())], ["doc_id", "quality", "grams"])

    found = chosen.mapInArrow(features, "doc_id long, quality int, grams binary").toPandas().sort_values(["doc_id", "quality"])
    positive = found["quality"].to_numpy() == 1
    nothing = np.zeros(1 << BITS)
    if not len(found) or positive.all() or not positive.any():
        return QualityModel(nothing, nothing, 0.0, 0.0, 0.0)
    index = [np.frombuffer(g, "<u2").astype(np.int32) for g in found["grams"]]
    counts = [1.0 + np.bincount(np.concatenate([g for g, p in zip(index, positive) if p == side]), minlength=1 << BITS) for side in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    values = [(ratio[g] / max(1e-9, np.sqrt((ratio[g] ** 2).sum()))).astype(np.float32) for g in index]
    rows = Rows(np.concatenate([[0], np.cumsum([len(g) for g in index])]), np.concatenate(index), np.concatenate(values))
    part = np.arange(len(rows)) % 5 == 0  # scores are calibrated on rows that the first fit has not seen
    if min(positive[part].sum(), (~positive[part]).sum()) < 5 or min(positive[~part].sum(), (~positive[~part]).sum()) < 5:
        part = np.ones(len(rows), bool)
        first = fit_hinge(rows, positive, 1 << BITS)
    else:
        first = fit_hinge(rows.take(np.flatnonzero(~part)), positive[~part], 1 << BITS)
    slope, shift = fit_sigmoid(rows.take(np.flatnonzero(part)).margins(*first), positive[part])
    weights, bias = fit_hinge(rows, positive, 1 << BITS)
    return QualityModel(ratio, weights, bias, slope, shift)


def with_scores(documents: DataFrame, model: QualityModel, score: str = "quality_score") -> DataFrame:
    """Add each whole text's ``score`` from 0 (poor) to 1 (good); NULL scores like an empty text.

    A column of that name is replaced; all others pass through."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return with_arrow_column(documents, score, "double", lambda batch: pa.array(shared.value.score(batch["text"])))
