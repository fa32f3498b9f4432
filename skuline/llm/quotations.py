"""Conversations rebuilt from messages that quote each other, with built-in functions only.

Mail and forum replies repeat what they answer, each line behind one ``>`` for every reply since.
A message's own lines are its body. What it quotes is looked up in the bodies of earlier messages line by
line and sentence by sentence, so a reply may quote a part, or answer between the parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuline.llm.id_sections import with_section
from skuline.llm.shared_tables import checkpointed, stored

MARKS = r"^(?:[ \t]{0,3}>)+"
#: The line that mail programs put before a quotation. Anywhere else such a line is text.
ATTRIBUTION = r"(?i)^on .{1,300} wrote:\s*$"
SENTENCE_END = r"(?<=[.!?…]) |(?<=[。！？])"
_ROWS_PER_SECTION = 20_000
#: Longer pieces count as so many characters. One less than a power of two, as prints keep the length in their last bits.
_LONGEST = 4095


def quoted_lines(text: Column) -> Column:
    """An array of the lines of a text: ``level`` (marks before it), ``line`` without them, and ``leads``, whether it
    only says who wrote the quotation that begins on the next line or after an empty one."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\r?\n")
    marks = F.transform(lines, lambda x: F.struct(F.regexp_extract(x, MARKS, 0).alias("marks"), x.alias("line")))
    plain = F.transform(marks, lambda x: F.struct(F.length(F.regexp_replace(x["marks"], "[^>]", "")).alias("level"), F.regexp_replace(x["line"], MARKS + " ?", "").alias("line")))

    def leads(x: Column, i: Column) -> Column:
        after, further = F.get(plain, i + 1), F.get(plain, i + 2)
        deeper = (after["level"] > x["level"]) | ((F.trim(after["line"]) == "") & (further["level"] > x["level"]))
        return F.coalesce(x["line"].rlike(ATTRIBUTION) & deeper, F.lit(False))

    return F.transform(plain, lambda x, i: F.struct(x["level"].alias("level"), x["line"].alias("line"), leads(x, i).alias("leads")))


def _passage(lines: Column, level: int) -> Column:
    own = F.filter(lines, lambda x: (x["level"] == level) & ~x["leads"])
    return F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), F.lit(" \t\r\n"))


def _pieces(lines: Column, level: Column) -> Column:
    """Prints of what stands at one level: all of it, its lines, and its sentences, which may run over line ends.

    A print is a hash of the words in lower case with single spaces; its last bits hold their length."""
    there = F.transform(lines, lambda x: F.when((x["level"] == level) & ~x["leads"], x["line"]).otherwise(""))
    # anything else between two lines leaves an empty one, which ends a paragraph as well
    blocks = F.split(F.array_join(there, "\n"), r"\n\s*\n")
    sentences = F.flatten(F.transform(blocks, lambda x: F.split(F.regexp_replace(x, r"\s+", " "), SENTENCE_END)))
    every = F.concat(F.array(F.array_join(there, " ")), there, sentences)
    normal = F.array_distinct(F.transform(every, lambda x: F.trim(F.lower(F.regexp_replace(x, r"\s+", " ")))))
    return F.transform(F.array_remove(normal, ""), lambda x: F.xxhash64(x).bitwiseAND(F.lit(~_LONGEST)).bitwiseOR(F.least(F.length(x), F.lit(_LONGEST)).cast("long")))


def _pairs(lines: Column, level: Column) -> Column:
    """Hashes of each two neighbouring lines with words at one level."""
    there = F.filter(lines, lambda x: (x["level"] == level) & ~x["leads"] & x["line"].rlike(r"\S"))
    normal = F.transform(there, lambda x: F.trim(F.lower(F.regexp_replace(x["line"], r"\s+", " "))))
    return F.array_distinct(F.zip_with(F.slice(normal, 1, F.greatest(F.size(normal) - 1, F.lit(0))), F.slice(normal, 2, F.size(normal)), lambda a, b: F.xxhash64(a, b)))


def _ends(lines: Column, level: Column) -> Column:
    """Hashes of the first and the last line with words at one level."""
    there = F.filter(lines, lambda x: (x["level"] == level) & ~x["leads"] & x["line"].rlike(r"\S"))
    ends = F.array_distinct(F.filter(F.array(F.get(there, F.lit(0)), F.get(there, F.size(there) - 1)), lambda x: x.isNotNull()))
    return F.array_distinct(F.transform(ends, lambda x: F.xxhash64(F.trim(F.lower(F.regexp_replace(x["line"], r"\s+", " "))))))


def _amount(pieces: Column) -> Column:
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda n, x: n + x.bitwiseAND(F.lit(_LONGEST)))


def split_quotations(messages: DataFrame) -> DataFrame:
    """``message_id``, ``body`` (without quotations) and ``levels``: for each level of quotation from 0, the body,
    the prints of its ``pieces``, the hashes of its ``pairs`` of lines, and the ``ends`` of the next deeper level."""
    split = messages.select("message_id", quoted_lines(F.col("text")).alias("lines"))
    lines = F.col("lines")
    present = F.array_distinct(F.transform(lines, lambda x: x["level"]))
    levels = F.transform(
        present,
        lambda n: F.struct(n.alias("level"), _pieces(lines, n).alias("pieces"), _pairs(lines, n).alias("pairs"), _ends(lines, n + 1).alias("ends")),
    )
    return split.select("message_id", _passage(lines, 0).alias("body"), F.filter(levels, lambda x: F.size(x["pieces"]) > 0).alias("levels"))


def _possible_parents(parts: DataFrame) -> DataFrame:
    """``message_id``, ``level`` and ``parent_id``: for every quoted piece, and for every two neighbouring lines, the latest
    earlier message with it in its body, and the latest one that has it there and also quotes the same lines next to it.

    A piece that very many messages share is searched in sections of ids, each of which hands its last
    original on to the next."""
    each = with_section(parts.select("message_id", "levels"), "message_id", _ROWS_PER_SECTION)
    each = each.select("message_id", "section", F.explode("levels").alias("l")).select("message_id", "section", "l.*")
    beside = F.flatten(F.transform("ends", lambda end: F.transform("pieces", lambda x: F.xxhash64(x, end))))
    both = each.select("message_id", "section", "level", F.explode(F.concat("pieces", "pairs", beside)).alias("print"))
    original = F.when(F.col("level") == 0, F.col("message_id"))
    # a message that quotes its own body has the quotation sorted first, so it cannot be its own parent
    inside = Window.partitionBy("print", "section").orderBy("message_id", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("print").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("print", "section").agg(F.max(original).alias("last")).select("print", "section", F.max("last").over(before).alias("carried"))
    found = both.withColumn("near", F.max(original).over(inside)).where("level > 0").join(carried.where("carried is not null"), ["print", "section"], "left")
    return found.select("message_id", "level", F.coalesce("near", "carried").alias("parent_id")).where("parent_id is not null").distinct()


def reply_links(parts: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of replies, from the parts of messages in order of message_id.

    The parent is the earlier message that has most of the quoted text: its body at one level of the quotation, and what it
    quotes itself at the deeper ones. So the deeper quotation decides between equal bodies, and where the
    message answered is missing, the nearest known one before it takes its place. Among equals the latest wins. A level
    of which less than a fifth is known, such as a greeting before unknown text, links nothing."""
    possible = _possible_parents(parts)
    own = parts.select("message_id", F.col("levels").alias("quoted"))
    theirs = parts.select(F.col("message_id").alias("parent_id"), F.col("levels").alias("held"))
    pairs = possible.join(own, "message_id").join(theirs, "parent_id")

    def at(levels: str, level: Column) -> Column:
        return F.flatten(F.transform(F.filter(levels, lambda x: x["level"] == level), lambda x: x["pieces"]))

    def total(amounts: Column) -> Column:
        return F.aggregate(amounts, F.lit(0).cast("long"), lambda n, x: n + x)

    deeper = F.filter("held", lambda x: x["level"] > 0)
    further = F.filter("quoted", lambda x: x["level"] > F.col("level"))
    pairs = pairs.select(
        "message_id", "level", "parent_id",
        F.array_intersect(at("quoted", F.col("level")), at("held", F.lit(0))).alias("known"),
        _amount(at("quoted", F.col("level"))).alias("amount"),
        total(F.transform(deeper, lambda x: _amount(F.array_intersect(x["pieces"], at("quoted", x["level"] + F.col("level")))))).alias("deeper"),
        total(F.transform(further, lambda x: _amount(x["pieces"]))).alias("below"),
        total(F.transform(deeper, lambda x: _amount(x["pieces"]))).alias("answered"),
    )
    # a parent may itself quote less of an older message than the reply does; what they share then stands for all of it
    alike = _amount(F.col("known")) + F.when((F.col("deeper") > 0) & (F.col("deeper") * 5 >= F.least("below", "answered")), F.col("below")).otherwise(F.col("deeper"))
    best = F.max(F.struct(alike.alias("alike"), "deeper", -F.col("level"), "parent_id")).alias("best")
    by_level = pairs.groupBy("message_id", "level").agg(best, F.array_distinct(F.flatten(F.collect_list("known"))).alias("known"), F.first("amount").alias("amount"))
    enough = by_level.where(_amount(F.col("known")) * 5 >= F.col("amount"))
    return enough.groupBy("message_id").agg(F.max("best").alias("best")).select("message_id", "best.parent_id")


def conversations(messages: DataFrame) -> DataFrame:
    """Conversations without quotations from messages (message_id, unique; text), one row each.

    ``conversation_id`` is the message that started the conversation, ``parent_id`` the one answered (NULL at the
    start), ``depth`` the number of replies up to this one, ``position`` the place in reply order from 0 (by depth,
    then message_id), ``body`` the message's own text. If the message answered is missing, ``parent_id`` is the nearest
    one before it that is quoted too. A message that quotes nothing known starts a conversation. NULL or empty texts give an empty body. All other columns are dropped."""
    parts = stored(split_quotations(messages), "message-parts")
    links = stored(reply_links(parts), "reply-links")
    above = parts.select("message_id").join(links, "message_id", "left")
    start = checkpointed(above.select("message_id", F.coalesce("parent_id", "message_id").alias("ancestor"), F.col("parent_id").isNotNull().cast("int").alias("depth")))
    above, climbing = start.where("depth = 0"), start.where("depth > 0")
    while True:  # each round doubles how far a message sees up its thread; those that see its start are done
        step = above.unionByName(climbing).select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("further"), F.col("depth").alias("more"))
        seen = checkpointed(climbing.join(step, "ancestor").select("message_id", F.col("further").alias("ancestor"), (F.col("depth") + F.col("more")).alias("depth"), "more"))
        above, climbing = above.unionByName(seen.where("more = 0").drop("more")), seen.where("more > 0").drop("more")
        if climbing.isEmpty():
            break
    # places within one depth are counted in sections of ids, so a large thread is not numbered by one task
    rows = above.withColumn("section", F.floor(F.col("message_id") / _ROWS_PER_SECTION))
    counts = rows.groupBy("ancestor", "depth", "section").agg(F.count("*").alias("n"))
    before = Window.partitionBy("ancestor").orderBy("depth", "section").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("ancestor", "depth", "section", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("ancestor", "depth", "section").orderBy("message_id")) - 1
    placed = rows.withColumn("within", within).join(offsets, ["ancestor", "depth", "section"])
    placed = placed.select("message_id", F.col("ancestor").alias("conversation_id"), "depth", (F.col("offset") + F.col("within")).alias("position"))
    return parts.select("message_id", "body").join(placed, "message_id").join(links, "message_id", "left").select("conversation_id", "position", "message_id", "parent_id", "depth", "body")
