"""Near-duplicate documents by 64-bit fingerprints (SimHash) that differ in few bits.

Two fingerprints that differ in at most ``d`` bits are found by the general pigeonhole principle:
cut the 64 bits into parts and deal ``d + 1`` units to the parts; then the two differ in fewer bits than
its units in at least one part. A part without units is never looked at.

1. Equal fingerprints are one class from here on.
2. Counts of all pairs of bits show which bits go together; these form one part.
3. How many pairs of fingerprints would meet in a part is estimated from the same counts, and the units
   are dealt by dynamic programming so that postings and comparisons together cost least.
4. Each class is posted under its bits of a part, with up to units - 1 of the set ones cleared: two
   that differ in so few bits share the value where only their common bits are set.
5. Classes of a posting list are compared on all bits. Lists of more than ``LONGEST`` classes are not
   compared in pairs: their members are listed under all values one bit away, where at most
   65 classes meet, all within two bits.
6. Links form connected components.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuline.llm.arrow_columns import with_arrow_column
from skuline.llm.connected import components
from skuline.llm.shared_tables import stored
from skuline.llm.word_arrays import mix

BITS = 64
SEED = 42
#: Posting lists up to this length are compared in pairs.
LONGEST = 500
#: Writing, shuffling and reading a posting costs about as much as so many comparisons.
_COMPARISONS_PER_POSTING = 100
_SECTION = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_sections(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in sections, each but the first led by the last ``overlap`` words before it."""
    before: list[bytes] = []
    start = 0
    while start < len(text):
        space = _SPACE.search(text, min(start + _SECTION, len(text)))
        end = space.start() if space else len(text)
        words = before + text[start:end].split()
        yield words
        before, start = words[-overlap:] if overlap else [], end + 1


def fingerprint(text: bytes, run: int = 3) -> int:
    """Bits set in over half of the hashes of a text's runs of ``run`` words, repeats included.

    A text of fewer words is one run; one without words has the fingerprint zero."""
    total, n, few = np.zeros(BITS, np.int64), 0, []
    for words in _word_sections(text.lower(), run - 1):
        if len(words) < run:
            few = words
            continue
        runs = map(b" ".join, zip(*(words[i:] for i in range(run))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, len(words) - run + 1)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    if not n and few:
        return xxhash.xxh64_intdigest(b" ".join(few), SEED)
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, name: str = "fingerprint", run: int = 3) -> DataFrame:
    """Add the fingerprint of ``text`` as a long; A-Z count as a-z, words are divided by ASCII white space.
    NULL counts as empty."""

    def made(batch: pa.RecordBatch) -> pa.Array:
        texts = batch["text"].cast(pa.large_binary())
        return pa.array(np.array([fingerprint(t.as_py() or b"", run) for t in texts], np.uint64).view(np.int64))

    return with_arrow_column(documents, name, "long", made)


def bit_counts(classes: DataFrame) -> np.ndarray:
    """How many fingerprints have both of two bits set, for all pairs of bits; the last cell is their number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1), np.int64)
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.ones((len(values), BITS + 1), np.float64)
            bits[:, :BITS] = np.unpackbits(values, axis=1, bitorder="little")
            total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "n"])

    found = np.zeros((BITS + 1) ** 2, np.int64)
    for cell, n in classes.select("fingerprint").mapInArrow(rows, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        found[cell] = n
    return found.reshape(BITS + 1, BITS + 1)


def correlated_parts(counts: np.ndarray, parts: int) -> list[list[int]]:
    """Bits dealt to parts of nearly equal size; each bit follows one that it strongly correlates with."""
    n = max(int(counts[-1, -1]), 1)
    share = counts[:BITS, -1] / n
    covariance = counts[:BITS, :BITS] / n - np.outer(share, share)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(covariance / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    left, dealt = list(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
        part = [max(left, key=lambda i: related[i, left].max())]
        left.remove(part[0])
        while len(part) < size:
            part.append(max(left, key=lambda i: related[i, part].mean()))
            left.remove(part[-1])
        dealt.append(part)
    return dealt


def meeting_chances(counts: np.ndarray, part: list[int], most: int) -> list[float]:
    """Chance that two fingerprints differ in 0, 1, ... ``most`` bits of a part.

    Each bit's agreement depends on that of the bit before it, as the counts of both say."""
    n = max(int(counts[-1, -1]), 1)
    ones = counts[:BITS, -1] / n
    states = np.zeros((most + 1, 2))  # differing bits so far; whether the last bit differs
    differs = 2 * ones[part[0]] * (1 - ones[part[0]])
    states[0, 0] = 1 - differs
    if most:
        states[1, 1] = differs
    for a, b in zip(part, part[1:]):
        both = counts[a, b] / n
        cells = np.array([[1 - ones[a] - ones[b] + both, ones[b] - both], [ones[a] - both, both]])
        joint = np.array([[(cells**2).sum(), 2 * (cells[:, 0] * cells[:, 1]).sum()], [2 * (cells[0] * cells[1]).sum(), 2 * (cells[0, 0] * cells[1, 1] + cells[0, 1] * cells[1, 0])]])
        chance = joint / np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
        moved = np.zeros_like(states)
        moved[:, 0] = states @ chance[:, 0]
        moved[1:, 1] = states[:-1] @ chance[:, 1]
        states = moved
    return states.sum(axis=1).tolist()


def deal_units(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """Deal ``units`` to parts at least cost, where ``costs[part][u]`` is the cost of ``u`` units."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        nxt: dict[int, tuple[float, list[int]]] = {}
        for dealt, (cost, chosen) in best.items():
            for more in range(units - dealt + 1):
                total = cost + part[more]
                if dealt + more not in nxt or total < nxt[dealt + more][0]:
                    nxt[dealt + more] = (total, [*chosen, more])
        best = nxt
    return best[units]


def plan_parts(counts: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of bits with their units, the cheapest of divisions into one to ``distance + 3`` parts."""
    n = int(counts[-1, -1])
    ones = counts[:BITS, -1] / max(n, 1)
    plans = []
    for parts in range(1, distance + 4):
        dealt, costs = correlated_parts(counts, parts), []
        for part in dealt:
            met = np.cumsum(meeting_chances(counts, part, distance)) * n * (n - 1) / 2
            posted = np.cumsum([n * math.comb(math.ceil(ones[part].sum()), cleared) for cleared in range(distance + 1)])
            costs.append([0.0, *(met + _COMPARISONS_PER_POSTING * posted).tolist()])
        cost, units = deal_units(costs, distance + 1)
        plans.append((cost, parts, [(part, u) for part, u in zip(dealt, units) if u]))
    return min(plans)[2]


def _postings(classes: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """Each class (id, fingerprint) under all values that the plan gives it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                piece = batch.slice(start, 1024)
                values = piece["fingerprint"].to_numpy().view(np.uint64)
                for number, (part, units) in enumerate(plan):
                    own = values & np.uint64(sum(1 << b for b in part))
                    for cleared in range(units):
                        for bits in combinations(part, cleared):
                            gone = np.uint64(sum(1 << b for b in bits))
                            has = np.flatnonzero(own & gone == gone)
                            posting = mix(mix(own[has] & ~gone) + np.uint64(number))
                            chosen = piece.take(pa.array(has))
                            yield pa.RecordBatch.from_arrays([pa.array(posting.view(np.int64)), chosen["id"], chosen["fingerprint"]], ["posting", "id", "fingerprint"])

    return classes.select("id", "fingerprint").mapInArrow(rows, "posting long, id long, fingerprint long")


def link_lists(postings: np.ndarray, fingerprints: np.ndarray, distance: int) -> np.ndarray:
    """For rows sorted by posting: the first row of the group that links within its list connect it to."""
    label = np.arange(len(postings))
    a, b, apart = [], [], 1
    while True:
        same = np.flatnonzero(postings[apart:] == postings[:-apart]) if apart < len(postings) else []
        if not len(same):
            break
        near = same[np.bitwise_count(fingerprints[same] ^ fingerprints[same + apart]) <= distance]
        a.append(near)
        b.append(near + apart)
        apart += 1
    if a:
        a, b = np.concatenate(a), np.concatenate(b)
        while True:
            least = label.copy()
            np.minimum.at(least, a, label[b])
            np.minimum.at(least, b, label[a])
            least = least[least]
            if (least == label).all():
                break
            label = least
    return label


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of sorted postings, cut so that no list is divided."""
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if kept is not None:
            batch = pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
        posting = batch["posting"].to_numpy()
        last = int(np.searchsorted(posting, posting[-1]))
        if last:
            yield batch.slice(0, last)
        kept = batch.slice(last)
    if kept is not None:
        yield kept


def _links(classes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between classes (id, fingerprint) that connect all within ``distance`` bits."""
    postings = stored(_postings(classes, plan_parts(bit_counts(classes), distance)), "fingerprint-postings")
    lists = postings.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1").hint("merge")
    listed = stored(postings.join(lists, "posting"), "fingerprint-lists")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_lists(batches):
            first = link_lists(batch["posting"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64), distance)
            linked = np.flatnonzero(first != np.arange(len(first)))
            ids = batch["id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[first[linked]]), pa.array(ids[linked])], ["a", "b"])

    short = listed.where(F.col("n") <= LONGEST).select("posting", "id", "fingerprint")
    pairs = short.repartition("posting").sortWithinPartitions("posting", "id").mapInArrow(compare, "a long, b long")

    crowded = listed.where(F.col("n") > LONGEST).select("id", "fingerprint").distinct()
    flipped = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    around = crowded.select("id", F.explode(F.concat(F.array("fingerprint"), flipped)).alias("value"))
    met = around.groupBy("value").agg(F.min("id").alias("a"), F.collect_list("id").alias("ids")).where(F.size("ids") > 1)
    return pairs.unionByName(met.select("a", F.explode("ids").alias("b")).where("a != b")).distinct()


def fingerprint_components(prints: DataFrame, distance: int = 2) -> DataFrame:
    """For each row of ``prints`` (doc_id, fingerprint): these two and ``component_id``, the smallest doc_id
    reachable over links between fingerprints that differ in at most ``distance`` (0 to 2) bits."""
    if not 0 <= distance <= 2:
        raise ValueError("long lists are searched one bit around their members, which finds differences of up to 2 bits")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-classes")
    linked = components(_links(classes, distance))
    labelled = classes.join(linked, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return prints.select("doc_id", "fingerprint").join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_fingerprint_documents(documents: DataFrame, distance: int = 2, run: int = 3) -> DataFrame:
    """``fingerprint_components`` of ``documents`` (doc_id, text). Texts without words share the fingerprint zero and
    link like any others; rows that repeat a doc_id keep their number; other columns are ignored."""
    prints = stored(with_fingerprint(documents.select("doc_id", "text"), run=run).select("doc_id", "fingerprint"), "fingerprints")
    return fingerprint_components(prints, distance)
