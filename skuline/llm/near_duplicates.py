"""Near-duplicate documents by an inverted join over the coordinates of MinHash signatures.

1. Every text becomes its set of word shingles. Texts with equal sets are one class from here on.
2. A signature has some coordinates; each is the pair of smallest shingle hashes under two
   random functions, so two sets agree on one with the square of their Jaccard similarity.
   Each class is posted under its coordinate-value pairs. To agree on ``MATCHES`` coordinates,
   two signatures must share one of the first ``COORDINATES - MATCHES + 1``: only that prefix is posted.
3. Posting lists of one class, and lists that hold exactly the classes of another list, are skipped.
4. The others are compared by blocks: agreeing coordinates are counted for all pairs of a block,
   and pairs with enough of them are confirmed on the full sets. A task emits links that
   span what it has found connected, never all pairs.
5. A long list is dealt to several blocks, and a few of its members go into each. Near copies are connected
   through these, so only members still apart from most of their list are compared with its other blocks.
   They meet the blocks in parts, so no comparison holds more than about two blocks. If they fill many
   parts, the list is first divided by a second agreeing coordinate, then by a third.
6. Links form connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuline.llm.connected import components
from skuline.llm.shared_tables import stored
from skuline.llm.word_arrays import Texts, find_words, gram_hashes, mix, range_hashes, text_blocks

COORDINATES = 20
MATCHES = 3
POSTED = COORDINATES - MATCHES + 1
#: Longer posting lists are dealt to blocks of about this many classes.
BLOCK = 1000
#: So many members of a long list are in all its blocks.
PIVOTS = 4
#: Members apart from most of their list are compared with all its blocks while they fill at most so many parts.
PARTS = 8
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 2**31, (2 * COORDINATES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, (2 * COORDINATES, 1), dtype=np.uint32)


def shingle_sets(block: Texts, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run."""
    words = find_words(block)
    grams, first = gram_hashes(words, size)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = dict(zip(short.tolist(), range_hashes(words.hashes, words.first[short], words.first[short + 1])))
    for i in range(len(block)):
        yield np.array([whole[i]], np.uint64) if i in whole else np.unique(grams[first[i] : first[i + 1]])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The coordinates of a non-empty set, as 64-bit values."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(2 * COORDINATES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 8192):
        np.minimum(least, (short[i : i + 8192] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return mix((least[::2].astype(np.uint64) << np.uint64(32)) | least[1::2])


def _signatures(documents: DataFrame, size: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, packed = [], [], []
            for block in text_blocks(batch["text"]):
                for shingles in shingle_sets(block, size):
                    counts.append(len(shingles))
                    total = range_hashes(shingles, np.array([0]), np.array([len(shingles)]))
                    keys.append(total.tobytes() + np.bitwise_xor.reduce(mix(shingles), initial=np.uint64(0)).tobytes())
                    packed.append(signature(shingles).tobytes() if len(shingles) else b"")
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signature"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_shingles long, set_key binary, signature binary")


def _postings(members: DataFrame, agreed: int = 0) -> DataFrame:
    """One row for each member and posted coordinate. Members of lists that agree on some coordinates already
    (``id``, ``label``, ``signature``, ``posting``, ``path``) are posted under each later one too.

    ``path`` holds the coordinates of a list in rising order, so two signatures meet in the list of their first ones."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.arange(POSTED + agreed)
        for batch in batches:
            values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint64).reshape(-1, COORDINATES)[:, : POSTED + agreed]
            path, posting = batch["path"].to_numpy(), batch["posting"].to_numpy().view(np.uint64)
            row, column = np.nonzero(number[None, :] >= (path % 32)[:, None])
            found = mix(posting[row] + mix(values[row, column] + column.astype(np.uint64)))
            columns = [batch["id"].take(pa.array(row)), batch["label"].take(pa.array(row)), pa.array(found.view(np.int64)), pa.array(path[row] * 32 + column + 1)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "posting", "path"])

    return members.select("id", "label", "signature", "posting", "path").mapInArrow(rows, "id long, label long, posting long, path long")


def _lists_to_compare(postings: DataFrame) -> DataFrame:
    """Posting lists with members of two labels or more, one for each distinct set of members: that of the first coordinates."""
    member = F.xxhash64("id")
    lists = postings.groupBy("posting", "path").agg(
        F.count("*").alias("n"), F.min("id").alias("low"), F.bit_xor(member).alias("members"), F.bit_xor(F.xxhash64(member)).alias("check"), (F.min("label") < F.max("label")).alias("divided")
    )
    return lists.where("divided").groupBy("n", "low", "members", "check").agg(F.min(F.struct("path", "posting")).alias("list")).select("list.posting", "list.path", "n")


class _Links:
    """Union-find over the rows of one comparison."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, a: int, b: int) -> bool:
        low, high = sorted((self.root[a], self.root[b]))
        if low == high:
            return False
        self.root[self.root == high] = low
        return True


def link_block(sets: list[np.ndarray], percent: int, signatures: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of rows that span all links among some sets: pairs with at least ``MATCHES`` equal
    coordinates whose intersection is at least ``percent`` of their union."""
    n = len(sets)
    agreeing = np.zeros((n, n), np.uint8)
    for column in signatures.T:
        agreeing += column[:, None] == column[None, :]
    a, b = np.nonzero(np.triu(agreeing >= MATCHES, 1))
    if not len(a):
        return []
    sizes = np.array([len(s) for s in sets])
    if n <= 8:
        common = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(a, b)])
    else:
        common = _common_counts(sets)[a, b]
    linked = 100 * common >= percent * (sizes[a] + sizes[b] - common)
    links = _Links(n)
    return [(i, j) for i, j in zip(a[linked].tolist(), b[linked].tolist()) if links.join(i, j)]


def _common_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Intersection sizes of all pairs: products of 0-1 matrices over the shingles that two sets or more hold."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, [low, low + columns])
        holds = np.zeros((len(sets), columns), np.float32)
        holds[row[a:b], column[a:b] - low] = 1
        total += holds @ holds.T
    return total.astype(np.int64)


def _links(documents: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between classes, enough to connect all that belong together."""
    members = classes.select("id", F.col("id").alias("label"), "signature", F.lit(0).cast("long").alias("posting"), F.lit(0).cast("long").alias("path"))
    links = None
    for agreed in range(MATCHES):
        postings = stored(_postings(members, agreed), "postings")
        blocks = F.ceil(F.col("n") / BLOCK).cast("int")
        listed = postings.select("posting", "id").join(_lists_to_compare(postings), "posting")
        listed = stored(listed.select("posting", "path", "id", blocks.alias("blocks"), _dealt("id", 1, blocks).alias("block")), "posting-lists")
        long = listed.where("blocks > 1")
        pivots = long.groupBy("posting", "blocks", _dealt("id", 2, F.lit(PIVOTS)).alias("pivot")).agg(F.min("id").alias("id"))
        found = _compared(documents, _comparisons(listed, pivots), size, percent, most=not agreed)
        links = stored(found if links is None else links.unionByName(found).distinct(), "links")
        if long.isEmpty():
            return links

        labelled = long.join(components(links), "id", "left").withColumn("label", F.coalesce("component_id", "id")).drop("component_id")
        counts = labelled.groupBy("posting", "label").agg(F.count("*").alias("n"))
        divided = counts.groupBy("posting").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("all"), F.count("*").alias("labels")).where("labels > 1")
        apart = stored(labelled.join(divided.select("posting", F.col("main.label").alias("main"), (F.col("all") - F.col("main.n")).alias("others")), "posting"), "lists-apart")
        # others meet every block in parts; if they are many, they wait for the next coordinate while there is one
        settled = apart if agreed == MATCHES - 1 else apart.where(F.col("others") <= PARTS * BLOCK)
        parts = F.ceil(F.col("others") / BLOCK).cast("int")
        if not settled.where("label != main").isEmpty():
            found = _compared(documents, _comparisons(settled, settled.where("label != main"), parts), size, percent, most=False)
            links = stored(links.unionByName(found).distinct(), "links")
        waiting = apart.where(F.col("others") > PARTS * BLOCK)
        if agreed == MATCHES - 1 or waiting.isEmpty():
            return links
        members = waiting.join(classes.select("id", "signature"), "id")
    return links


def _dealt(column: str, seed: int, parts: Column) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(seed)), parts).cast("int")


def _comparisons(listed: DataFrame, everywhere: DataFrame, parts: Column | None = None) -> DataFrame:
    """``id`` and ``comparison`` of all members in their own block, and of some in every block of their list. With
    ``parts``, these are divided, and each block meets one part at a time."""
    blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    if parts is None:
        own, spread = listed.withColumn("part", F.lit(0)), everywhere.select("posting", "id", blocks, F.lit(0).alias("part"))
    else:
        own = listed.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        spread = everywhere.select("posting", "id", blocks, _dealt("id", 3, parts).alias("part"))
    return own.select("posting", "id", "block", "part").unionByName(spread).select("id", F.xxhash64("posting", "block", "part").alias("comparison"))


def _compared(documents: DataFrame, members: DataFrame, size: int, percent: int, most: bool = True) -> DataFrame:
    """Links found within comparisons, given as rows of ``id`` and ``comparison``; ``most`` says that these name a
    large share of all documents. Otherwise Spark sends the ids to the texts while they are few."""
    members = stored(members, "comparisons")

    wanted = members.groupBy("id").agg(F.count("*").alias("n"))
    if most:  # always by sort and merge: these classes grow with the corpus, so no size of it should depend on a broadcast
        wanted = wanted.hint("merge")
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(wanted, "id").select("id", "text")

    def packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                sets = [s.tobytes() for s in shingle_sets(block, size)]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(block.first_row, len(block)), pa.array(sets, pa.binary())], ["id", "shingles"])

    sets = texts.mapInArrow(packed_sets, "id long, shingles binary")
    together = members.join(sets, "id").repartition("comparison").sortWithinPartitions("comparison")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles in _groups(batches):
            ids, first = np.unique(ids, return_index=True)
            sets = [np.frombuffer(shingles[i], np.uint64) for i in first]
            found = link_block(sets, percent, np.array([signature(s) for s in sets]))
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return together.mapInArrow(compare, "a long, b long").distinct()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and sets of each comparison from rows sorted by it."""
    current, ids, shingles = None, [], []
    for batch in batches:
        for comparison, id_, packed in zip(batch["comparison"].to_pylist(), batch["id"].to_pylist(), batch["shingles"]):
            if comparison != current:
                if len(ids) > 1:
                    yield np.array(ids), shingles
                current, ids, shingles = comparison, [], []
            ids.append(id_)
            shingles.append(packed.as_py())
    if len(ids) > 1:
        yield np.array(ids), shingles


def near_duplicate_components(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): ``doc_id``, ``n_shingles`` and ``component_id``.

    Two texts are linked if their sets of ``shingle_words``-word runs have an intersection of at
    least ``percent`` of their union; words are divided by ASCII white space and A-Z count as
    a-z. ``component_id`` is the smallest doc_id reachable over links, itself included. A text
    with fewer words is one run; an empty or NULL text has no run and no link. Rows that
    repeat a doc_id keep their number. A pair exactly at 80 percent is missed about once in a
    million pairs, more similar ones far less often."""
    signatures = stored(_signatures(documents, shingle_words), "signatures")
    filled = signatures.where("n_shingles > 0")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    classes = stored(classes, "classes")
    linked = components(_links(documents, classes, shingle_words, percent))
    labelled = classes.select("set_key", "id").join(linked, "id", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    found = filled.select("doc_id", "n_shingles", "set_key").join(labelled, "set_key").select("doc_id", "n_shingles", "component_id")
    return found.unionByName(signatures.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def without_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id; all columns kept."""
    found = near_duplicate_components(documents, shingle_words, percent)
    dropped = stored(found.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return documents.join(dropped, "doc_id", "left_anti")
