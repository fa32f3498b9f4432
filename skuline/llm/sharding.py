"""Shards of nearly equal bytes for groups of rows that have to stay together, by differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuline.llm.shared_tables import stored

#: So many groups are divided at once in a task; the driver then combines one partial partition for each such block.
BLOCK = 100_000
_ROWS_PER_COUNT = 50_000


def difference(partials: list[list[tuple[int, object]]]) -> list[tuple[int, list[object]]]:
    """Combine partial partitions into one of nearly equal sums.

    A partial partition is a list of parts (sum, content), the same number in each. The two with the
    largest spread between their parts are combined again and again, the largest part of one
    with the smallest of the other. Returns the parts with all contents that came together."""
    ordered = [sorted(parts, key=lambda part: -part[0]) for parts in partials]
    heap = [(parts[-1][0] - parts[0][0], i, parts) for i, parts in enumerate(ordered)]
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heap[0]
        both = [(x + y, (r, s) if r and s else r or s) for (x, r), (y, s) in zip(a, reversed(b))]
        both.sort(key=lambda part: -part[0])
        number += 1
        heapq.heapreplace(heap, (both[-1][0] - both[0][0], number, both))
    return [(total, _contents(content)) for total, content in heap[0][2]] if heap else []


class Item:
    """A leaf of the nested pairs in which combined parts keep their contents."""

    def __init__(self, value: object) -> None:
        self.value = value


def _contents(nested: object) -> list[object]:
    out, left = [], [nested]
    while left:
        part = left.pop()
        if isinstance(part, Item):
            out.append(part.value)
        elif part:
            left.extend(part)
    return out


def assign_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) to groups (``content``, ``bytes``), one row each.

    Blocks of groups are divided where they lie. Each block leaves only the sums of its parts, and these
    partial partitions are combined by the same rule on the driver: one for every 100,000 groups,
    or for every task if it has fewer."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["content"].to_pylist(), batch["bytes"].to_pylist()))
        block = TaskContext.get().partitionId() << 32
        while some := list(islice(rows, BLOCK)):
            empty = [(0, None)] * (shards - 1)
            for part, (_, members) in enumerate(difference([[(size, Item(i)), *empty] for i, (_, size) in enumerate(some)])):
                if members:
                    columns = [pa.array([some[i][0] for i in members], pa.binary()), pa.array([some[i][1] for i in members], pa.int64())]
                    columns += [pa.array([block] * len(members), pa.int64()), pa.array([part] * len(members), pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["content", "bytes", "block", "part"])
            block += 1

    divided = stored(groups.sortWithinPartitions("content").mapInArrow(divide, "content binary, bytes long, block long, part int"), "divided-groups")
    partials: dict[int, list[tuple[int, object]]] = {}
    for row in divided.groupBy("block", "part").agg(F.sum("bytes").alias("bytes")).orderBy("block", "part").toLocalIterator():
        partials.setdefault(row["block"], []).append((row["bytes"], Item((row["block"], row["part"]))))
    padded = [parts + [(0, None)] * (shards - len(parts)) for parts in partials.values()]
    placed = [(block, part, shard) for shard, (_, parts) in enumerate(difference(padded)) for block, part in parts]
    places = groups.sparkSession.createDataFrame(placed, "block long, part int, shard int")
    return divided.join(places, ["block", "part"]).select("content", "bytes", "shard")


def numbered(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in no set order.

    A group's rows are counted in sections of some ten thousand by a hash of ``key``; a row's number is
    that within its section after all rows of the sections before, so no task needs a whole group."""
    sections = F.lit(1 + rows.count() // _ROWS_PER_COUNT)
    rows = rows.withColumn("__section", F.pmod(F.xxhash64(key), sections))
    counts = rows.groupBy(group, "__section").agg(F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("__section").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "__section", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__offset"))
    within = F.row_number().over(Window.partitionBy(group, "__section").orderBy(key)) - 1
    out = rows.withColumn("__within", within).join(offsets, [group, "__section"])
    return out.withColumn(name, F.col("__offset") + F.col("__within")).drop("__section", "__offset", "__within")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (none for NULL) plus one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Put documents (doc_id, text) into ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``, the place in the
    shard from 0 without gaps. Equal texts stay together, and NULL is equal to an empty text; so
    no shard can be smaller than the largest group of copies."""
    whole = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text_bytes(whole).alias("size"), F.crc32(whole.cast("binary")).alias("text_crc32"), F.unhex(F.md5(whole.cast("binary"))).alias("content"))
    rows = stored(rows, "document-sizes")
    groups = rows.groupBy("content").agg(F.sum("size").alias("bytes"))
    placed = rows.join(assign_groups(groups, shards).select("content", "shard"), "content")
    return numbered(stored(placed.drop("content"), "placed-documents"), "shard", "doc_id", "slot")
