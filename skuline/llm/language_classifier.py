"""Language of a text in two steps: its language family, then a duel of each pair of relatives."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuline.llm.arrow_columns import with_arrow_column
from skuline.llm.linear import Rows, fit_hinge, fit_sigmoid
from skuline.llm.quality_classifier import labelled_sample
from skuline.llm.text_grams import byte_grams

BITS = 14
SIZES = (1, 2, 3)

#: Families of some language codes. A code that is not listed belongs to the family "other".
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "uralic": ["et", "fi", "hu"],
}


@dataclass
class Duel:
    """A linear model that tells ``first`` (positive margins) from ``second``."""

    first: str
    second: str
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def chance(self, vectors: np.ndarray) -> np.ndarray:
        """How likely the first side is, for each row."""
        margin = vectors @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    between_families: list[Duel]
    within_family: dict[str, list[Duel]]

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and the share of won chances in both steps, multiplied."""
        names = sorted(self.families)
        family, language_score = _winner(names, self.between_families, vectors)
        language = np.empty(len(vectors), object)
        for name in names:
            rows = np.flatnonzero(family == name)
            if len(rows):
                language[rows], share = _winner(self.families[name], self.within_family[name], vectors[rows])
                language_score[rows] *= share
        return language, language_score


def _winner(names: list[str], duels: list[Duel], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The name with the highest mean chance over its duels (the first of equals), and that mean."""
    if len(names) == 1:
        return np.full(len(vectors), names[0], object), np.ones(len(vectors))
    total = np.zeros((len(vectors), len(names)))
    for duel in duels:
        chance = duel.chance(vectors)
        total[:, names.index(duel.first)] += chance
        total[:, names.index(duel.second)] += 1 - chance
    best = total.argmax(axis=1)
    return np.array(names, object)[best], total.max(axis=1) / (len(names) - 1)


def _vectors(column: pa.Array) -> Iterator[np.ndarray]:
    """The unit-length vector of square-rooted n-gram counts of each whole text."""
    for grams in byte_grams(column, SIZES, BITS):
        roots = np.sqrt(np.bincount(grams, minlength=1 << BITS).astype(np.float32))
        yield roots / max(1.0, np.sqrt(float(len(grams))))


def _fit_duel(first: str, second: str, rows: Rows, positive: np.ndarray) -> Duel:
    weights, bias = fit_hinge(rows, positive, 1 << BITS, cost=10.0)
    return Duel(first, second, weights.astype(np.float32), bias, *fit_sigmoid(rows.margins(weights, bias), positive))


def fit(documents: DataFrame, max_per_language: int = 1500, families: Mapping[str, list[str]] = FAMILIES) -> LanguageModel | None:
    """Learn from the rows of ``documents`` (doc_id, text, lang) that have a language and a letter.

    The model is fitted on a bounded sample: at most ``max_per_language`` documents of each
    language, chosen by a hash of their id. Without any such row there is no model."""
    usable = documents.where(F.col("lang").isNotNull() & has_letter("text")).select("doc_id", "lang")
    sample = labelled_sample(usable, "lang", max_per_language)
    chosen = documents.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, value = [], []
            for vector in _vectors(batch["text"]):
                found = np.flatnonzero(vector)
                index.append(found.astype("<u2").tobytes())
                value.append(vector[found].astype("<f4").tobytes())
            columns = [batch["doc_id"], batch["lang"], pa.array(index, pa.binary()), pa.array(value, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "index", "value"])

    found = chosen.mapInArrow(features, "doc_id long, lang string, index binary, value binary").toPandas()
    if not len(found):
        return None
    found = found.sort_values(["doc_id", "lang"])
    index = [np.frombuffer(x, "<u2").astype(np.int32) for x in found["index"]]
    rows = Rows(
        np.concatenate([[0], np.cumsum([len(x) for x in index])]),
        np.concatenate(index),
        np.concatenate([np.frombuffer(x, "<f4") for x in found["value"]]),
    )
    family_of = {language: name for name, members in families.items() for language in members}
    language = found["lang"].to_numpy(object)
    family = np.array([family_of.get(x, "other") for x in language], object)
    members = {name: sorted(set(language[family == name])) for name in sorted(set(family))}

    def duels(names: list[str], of_row: np.ndarray) -> list[Duel]:
        out = []
        for a, b in combinations(names, 2):
            both = np.flatnonzero((of_row == a) | (of_row == b))
            out.append(_fit_duel(a, b, rows.take(both), of_row[both] == a))
        return out

    return LanguageModel(members, duels(list(members), family), {name: duels(own, language) for name, own in members.items()})


def has_letter(text: str) -> F.Column:
    """Whether a text column holds a letter of any script; false for NULL."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def with_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) for each whole text.

    A text that is NULL or has no letter gets ``und`` with score 0, and so does every text
    without a model. Columns of these names are replaced; all others pass through."""
    documents = documents.drop("lang_pred", "lang_score")
    if model is None:
        return documents.withColumns({"lang_pred": F.lit("und"), "lang_score": F.lit(0.0)})
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predicted(batch: pa.RecordBatch) -> pa.Array:
        languages, scores = [pa.array([], pa.string())], [pa.array([], pa.float64())]
        vectors = _vectors(batch["__lower"])
        while some := list(islice(vectors, 64)):
            language, score = shared.value.predict(np.array(some))
            languages.append(pa.array(language, pa.string()))
            scores.append(pa.array(score, pa.float64()))
        return pa.StructArray.from_arrays([pa.concat_arrays(languages), pa.concat_arrays(scores)], ["lang", "score"])

    known = has_letter("text")
    found = with_arrow_column(documents.withColumn("__lower", F.lower("text")), "__found", "struct<lang: string, score: double>", predicted)
    return found.withColumns(
        {
            "lang_pred": F.when(known, F.col("__found.lang")).otherwise("und"),
            "lang_score": F.when(known, F.col("__found.score")).otherwise(0.0),
        }
    ).drop("__found", "__lower")
