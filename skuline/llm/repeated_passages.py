"""Passages that repeat within or across documents, by sparse suffixes.

1. Suffixes are kept only where the content selects them: at the smallest hash among each
   ``min_words - ANCHOR + 1`` neighbouring runs of ``ANCHOR`` words. Two equal passages of ``min_words``
   select the same place inside them, wherever they stand.
2. The suffixes are sorted by a hash of their first ``ANCHOR`` words, so that equal ones become neighbours;
   those without an equal neighbour are dropped.
3. Matches are extended from the others to the left and right, one word at a time: every
   stretch of ``min_words`` words around a suffix is looked up among all such stretches, and the
   stretches found elsewhere are joined to passages of full length.

Whole texts that are equal are recognised first and count as one in these steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skuline.llm.arrow_columns import with_arrow_column
from skuline.llm.shared_tables import stored
from skuline.llm.word_arrays import find_words, gram_hashes, range_hashes, text_blocks

ANCHOR = 25


def selected_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest value in each run of ``width`` neighbours (the last of equals)."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes[::-1], width)
    return np.unique(len(hashes) - 1 - (np.arange(len(least)) + least.argmin(axis=1)))


def _suffixes(documents: DataFrame, min_words: int) -> DataFrame:
    """For each document its number of words, a hash of all of them, and its selected suffixes."""
    width = min_words - ANCHOR + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = find_words(block)
                whole = range_hashes(words.hashes, words.first[:-1], words.first[1:]).view(np.int64)
                grams, first = gram_hashes(words, ANCHOR)
                places = [selected_places(grams[a:b], width) for a, b in zip(first[:-1], first[1:])]
                suffixes = [grams[a:b][p].view(np.int64) for a, b, p in zip(first[:-1], first[1:], places)]
                columns = [
                    batch["doc_id"].slice(block.first_row, len(block)),
                    pa.array(np.diff(words.first).astype(np.int32)),
                    pa.array(whole),
                    pa.array([p.astype(np.int32) for p in places], pa.list_(pa.int32())),
                    pa.array(suffixes, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "content", "places", "suffixes"])

    schema = "doc_id long, n_words int, content long, places array<int>, suffixes array<long>"
    return documents.select("doc_id", "text").mapInArrow(rows, schema)


def with_equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``place`` of those sorted suffixes that equal the one before or after them.

    The first and last rows of a task stay too, as their neighbour may be in another task. One that
    has no equal is dropped when matches are extended."""
    names = ["doc_id", "place", "suffix"]
    held, like_previous = [np.zeros(0, np.int64)] * 3, True  # the last row waits for the one after it
    for batch in batches:
        if batch.num_rows:
            columns = [np.concatenate([h, batch[name].to_numpy()]) for h, name in zip(held, names)]
            like_next = columns[2][1:] == columns[2][:-1]
            before = np.concatenate([[like_previous], like_next])
            keep = np.flatnonzero(before[:-1] | like_next)
            yield _doc_places(columns[0][keep], columns[1][keep])
            held, like_previous = [c[-1:] for c in columns], before[-1]
    yield _doc_places(*held[:2])


def _doc_places(ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places.astype(np.int32))], ["doc_id", "place"])


def _stretches(texts: DataFrame, min_words: int) -> DataFrame:
    """Hashes of all stretches of ``min_words`` words that hold one of a text's ``places``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = find_words(block)
                stretches, first = gram_hashes(words, min_words)
                ids, starts, found = [], [], []
                for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    place = batch["places"][block.first_row + i].values.to_numpy()
                    near = np.zeros(b - a + 1, np.int32)
                    np.add.at(near, np.clip(place - (min_words - ANCHOR), 0, b - a), 1)
                    np.add.at(near, np.clip(place + 1, 0, b - a), -1)
                    at = np.flatnonzero(np.cumsum(near[:-1]))
                    ids.append(np.full(len(at), batch["doc_id"][block.first_row + i].as_py()))
                    starts.append(at)
                    found.append(stretches[a + at])
                columns = [np.concatenate(ids), np.concatenate(starts).astype(np.int32), np.concatenate(found).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "at", "stretch"])

    return texts.select("doc_id", "text", "places").mapInArrow(rows, "doc_id long, at int, stretch long")


def _matches(documents: DataFrame, min_words: int) -> tuple[DataFrame, DataFrame]:
    """Every repeated stretch of ``min_words`` words (``at``), and the texts that are equal as a whole."""
    suffixes = stored(_suffixes(documents, min_words).where(F.col("n_words") >= min_words), "suffixes")
    texts = suffixes.groupBy("content").agg(F.min("doc_id").alias("first_doc_id"), F.count_distinct("doc_id").alias("n"))
    same = suffixes.select("doc_id", "n_words", "content").join(texts.where("n > 1"), "content")
    same = stored(same.select("doc_id", "n_words", "first_doc_id").distinct(), "equal-texts")
    copies = same.where("doc_id != first_doc_id").select("doc_id")

    each = suffixes.join(copies, "doc_id", "left_anti").select("doc_id", F.explode(F.arrays_zip("places", "suffixes")).alias("s"))
    each = each.select("doc_id", F.col("s.places").alias("place"), F.col("s.suffixes").alias("suffix"))
    order = ["suffix", "doc_id", "place"]  # all three set the ranges, so a suffix of very many texts spreads over tasks
    alike = each.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(with_equal_neighbours, "doc_id long, place int")
    places = stored(alike.groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("places")), "repeated-suffixes")

    # by sort and merge at any size: how many documents share passages grows with the corpus
    around = stored(_stretches(documents.select("doc_id", "text").join(places.hint("merge"), "doc_id"), min_words), "stretches")
    firsts = around.groupBy("stretch").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max(F.struct("doc_id", "at")).alias("last"))
    found = around.join(firsts.where("first != last").select("stretch", "first"), "stretch").select(
        "doc_id", "at", (F.struct("doc_id", "at") == F.col("first")).alias("is_first"), F.col("first.doc_id").alias("first_doc_id")
    )
    return found, same


def _passages(found: DataFrame, same: DataFrame, min_words: int, apart_by: tuple[str, ...] = ("is_first",)) -> DataFrame:
    """Stretches joined to passages where they overlap or touch and agree in the columns ``apart_by``; equal texts are one passage."""
    keys = ["doc_id", *apart_by]
    in_order = Window.partitionBy(*keys).orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(in_order) > min_words, F.lit(True))
    passages = (
        found.withColumn("apart", apart.cast("int"))
        .withColumn("passage", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "passage")
        .agg(F.min("at").alias("first_word"), (F.max("at") + min_words).alias("end_word"), F.min("first_doc_id").alias("first_doc_id"))
    )
    whole = same.select("doc_id", F.lit(0).alias("first_word"), F.col("n_words").alias("end_word"), (F.col("doc_id") == F.col("first_doc_id")).alias("is_first"), "first_doc_id")
    return passages.select(whole.columns).unionByName(whole)


def repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """All passages of ``min_words`` (more than 25) or more words that stand at two places or more.

    One row for each place: ``doc_id``, ``first_word`` and ``end_word`` (counted from 0, end excluded),
    ``is_first`` (whether it is the place with the smallest doc_id and word number, which a
    deduplication keeps) and ``first_doc_id`` (the document with that place; the smallest one if parts of the passage
    come from several). Words are divided by ASCII white space, and A-Z count as a-z. Texts that are
    NULL, empty or shorter have no rows. ``doc_id`` has to be unique; rows that repeat one count as one text."""
    return _passages(*_matches(documents, min_words), min_words)


def _cut_words(text: str, spans: dict[str, list[dict]]) -> str:
    """The text without its repeated words and the white space after them; see ``without_repeated_passages``."""
    words = find_words(next(text_blocks(pa.array([text]))))
    gone = np.zeros(len(words.starts) + 1, bool)
    for kind, value in (("again", True), ("first", False), ("elsewhere", True)):
        for span in spans[kind] or []:
            gone[span["first_word"] : span["end_word"]] = value
    data, kept, at = text.encode(), [], 0
    edges = np.flatnonzero(np.diff(gone, prepend=False))
    for first, end in edges.reshape(-1, 2):
        kept.append(data[at : words.starts[first]])
        at = words.starts[end] if end < len(words.starts) else len(data)
    return b"".join([*kept, data[at:]]).decode()


def without_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Documents in which each passage of ``min_words`` or more words stands only at its first place.

    What stands first in another document goes. What repeats only within one text, such as a refrain or a row of equal
    words, keeps its first place whole, also where later places overlap it. All columns are kept; ``n_chars``, if
    there, is counted anew for changed texts. A document of which no word remains is dropped."""
    found, same = _matches(documents, min_words)
    found = found.withColumn("own", F.col("first_doc_id") == F.col("doc_id"))
    passages = _passages(found, same, min_words, ("is_first", "own"))
    # first places only matter to texts that repeat them themselves
    own, span = F.col("first_doc_id") == F.col("doc_id"), F.struct("first_word", "end_word")
    spans = passages.groupBy("doc_id").agg(
        F.collect_list(F.when(~own, span)).alias("elsewhere"),
        F.collect_list(F.when(own & ~F.col("is_first"), span)).alias("again"),
        F.collect_list(F.when(own & F.col("is_first"), span)).alias("first"),
    )
    spans = spans.where((F.size("elsewhere") > 0) | (F.size("again") > 0))
    kept = F.when(F.size("again") > 0, F.col("first"))
    spans = stored(spans.select("doc_id", F.struct("elsewhere", "again", kept.alias("first")).alias("__spans")), "repeated-passages")

    def cut(batch: pa.RecordBatch) -> pa.Array:
        return pa.array([_cut_words(text, found) for text, found in zip(batch["__text"].to_pylist(), batch["__spans"].to_pylist())], pa.string())

    texts = documents.withColumnRenamed("text", "__text").join(spans, "doc_id")
    changed = with_arrow_column(texts, "text", "string", cut).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return documents.join(spans, "doc_id", "left_anti").unionByName(changed.select(documents.columns))
