"""Finds and removes passages of benchmark items in training texts, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuline.llm.shared_tables import stored

WINDOW = 10
#: Word characters are 0-9, a letter of a to z in either case, and everything outside ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Benchmark windows of up to so many bytes go to every executor; more are joined by shuffle.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
#: What a window takes besides its text: its set's number and the entry of the hash table.
_BYTES_PER_WINDOW = 64
_WORDS_PER_ROW = 4000


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, GAP + "+"), "")


def _windows(tokens: str, size: int, first: Column | int = 0) -> Column:
    """All runs of ``size`` words of an array column, with the place of each one's first word."""
    last = F.size(tokens) - F.lit(size - 1)
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    first = first if isinstance(first, Column) else F.lit(first)
    return F.transform(starts, lambda i: F.struct((first + i - 1).alias("at"), F.array_join(F.slice(tokens, i, size), " ").alias("window")))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each distinct window of the items (item_id, text): ``window``, its number of
    words ``size`` and the ``items`` that hold it. A shorter item is one window; one without
    words has none."""
    items = benchmark.select("item_id", words(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    short = items.where(F.size("tokens") < window).select("item_id", F.size("tokens").alias("size"), F.array_join("tokens", " ").alias("window"))
    full = items.select("item_id", F.explode_outer(_windows("tokens", window)).alias("w")).where(F.col("w").isNotNull())
    every = full.select("item_id", F.lit(window).alias("size"), "w.window").unionByName(short)
    return every.groupBy("window", "size").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def _hits(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id``, ``at``, ``size`` and ``item_set`` of every place where a document repeats one of the stored windows.

    Documents are cut into overlapping rows of some thousand words first, so a very long text never becomes one huge
    row of windows."""
    weight = F.sum(F.octet_length("window") + _BYTES_PER_WINDOW).alias("bytes")
    weights = windows.groupBy("size").agg(weight).collect()  # at most one row for each length up to that of a window
    found = None
    for size, total in sorted((r["size"], r["bytes"]) for r in weights):
        same_size = windows.where(F.col("size") == size).select("window", "size", "item_set")
        if total <= MAX_BROADCAST_BYTES:
            same_size = F.broadcast(same_size)
        tokens = documents.select("doc_id", words(F.col("text")).alias("tokens"))
        starts = F.sequence(F.lit(0), F.greatest(F.size("tokens") - 1, F.lit(0)), F.lit(_WORDS_PER_ROW))
        parts = F.transform(starts, lambda s: F.struct(s.alias("first"), F.slice("tokens", s + 1, _WORDS_PER_ROW + size - 1).alias("tokens")))
        # the outer form of explode keeps Spark from deriving a filter that would split each text once for every word
        part = tokens.select("doc_id", F.explode_outer(parts).alias("part")).select("doc_id", "part.first", "part.tokens")
        spans = part.select("doc_id", F.explode_outer(_windows("tokens", size, F.col("first"))).alias("w")).select("doc_id", "w.at", "w.window")
        hits = spans.join(same_size, "window").select("doc_id", "at", "size", "item_set")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return documents.select("doc_id", F.lit(0).alias("at"), F.lit(0).alias("size"), F.lit("").alias("item_set")).limit(0)
    return found


def _spans() -> Column:
    return F.sort_array(F.collect_set(F.struct("at", "size"))).alias("spans")


def _stored_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The windows of the items with ``item_set``, which names the set of items that hold each."""
    items = F.array_join(F.transform("items", lambda x: x.cast("string")), ",")
    return stored(benchmark_windows(benchmark, window).withColumn("item_set", F.md5(items.cast("binary"))), "benchmark-windows")


def contaminated_spans(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents (doc_id, text) repeat benchmark items (item_id, text).

    One row for each document with a hit: ``doc_id``, ``spans`` (array of ``at``, the number of
    a word from 0, and ``size`` in words, in text order, overlapping ones not joined) and
    ``items`` (ids of the items, sorted). Windows are compared as whole strings. Rows that
    share a doc_id count as one document with all their hits. An empty table on either side
    gives no rows.

    Hits carry a short name for the set of items that share a window; the ids are looked up once
    for each document and set, so a line that very many items share is not copied to every hit."""
    windows = _stored_windows(benchmark, window)
    sets = F.sort_array(F.collect_set("item_set")).alias("item_sets")
    found = stored(_hits(documents, windows).groupBy("doc_id").agg(_spans(), sets), "contaminated-spans")
    members = windows.groupBy("item_set").agg(F.first("items").alias("items")).select("item_set", F.explode("items").alias("item"))
    each = found.select(F.col("doc_id").alias("__id"), F.explode("item_sets").alias("item_set")).join(members, "item_set")
    items = each.groupBy("__id").agg(F.sort_array(F.collect_set("item")).alias("__items"))
    named = found.join(items, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    return named.select("doc_id", "spans", F.coalesce("__items", F.array()).alias("items"))


def covered_words(spans: Column) -> Column:
    """How many words lie in at least one of the sorted spans."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))

    def add(so_far: Column, span: Column) -> Column:
        end = span["at"] + span["size"]
        new = F.greatest(F.lit(0), end - F.greatest(so_far["end"], span["at"]))
        return F.struct((so_far["covered"] + new).alias("covered"), F.greatest(so_far["end"], end).alias("end"))

    return F.aggregate(spans, start, add, lambda x: x["covered"])


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep_rest: bool = False, short_share: float = 0.0) -> DataFrame:
    """Documents without benchmark passages, all columns kept.

    Documents with a hit go; if all their hits are items shorter than the window, only where these make up more
    than ``short_share`` of the words. With ``keep_rest`` they stay and only the hit words go, each with
    the characters between it and the word before; n_chars, if there, is counted anew."""
    hits = _hits(documents, _stored_windows(benchmark, window))
    spans = stored(hits.groupBy("doc_id").agg(_spans()), "contaminated-spans").select("doc_id", F.col("spans").alias("__spans"))
    if not keep_rest:
        hits = spans.select(F.col("doc_id").alias("__id"), F.exists("__spans", lambda s: s["size"] == window).alias("__full"), covered_words(F.col("__spans")).alias("__covered"))
        leaks = F.col("__full") | (F.col("__covered") > F.size(words(F.col("text"))) * F.lit(short_share))
        return documents.join(hits, (F.col("doc_id") == F.col("__id")) & leaks, "left_anti")
    pieces = F.regexp_extract_all("text", F.lit(f"{GAP}*{WORD}+"), 0)
    tail = F.regexp_extract("text", f"{GAP}*$", 0)
    clean = F.filter(pieces, lambda _, i: ~F.exists("__spans", lambda s: (i >= s["at"]) & (i < s["at"] + s["size"])))
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(F.concat(F.array_join(clean, ""), tail))
    out = documents.join(spans, "doc_id", "left").withColumn("text", text)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns)
