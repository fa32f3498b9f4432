"""Fingerprints of documents from terms of medium rarity, with built-in functions only.

Terms that very many or very few documents use say little about what a text is a copy of. The
lexicon keeps those in a band of inverse document frequency. It is divided at random into
subsets; the fingerprint has, for each subset, a hash of the document's distinct terms in it. An edit changes the subsets of the terms it touches and leaves the others.
A document without a term in the band is told apart by all its terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuline.llm.decontamination import words
from skuline.llm.id_sections import with_section

#: Terms in fewer or more than these shares of all documents are left out.
RAREST, COMMONEST = 0.0005, 0.1
#: Subsets at each of these thinnings (one term in 1, 8 and 64): long texts fill the thin ones well, short texts the full ones.
SUBSETS, THINNINGS = 32, (0, 3, 6)
_DIGITS = 4
#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"
_EMPTY = "0" * _DIGITS


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text. In scripts without spaces each two neighbouring letters count as
    a word too; a text without words, such as "?!", is one term."""
    pairs = F.when(text.rlike(_UNSPACED), F.regexp_extract_all(text, F.lit(f"(?=({_UNSPACED}{{2}}))"), F.lit(1)))
    found = F.array_distinct(F.concat(words(text), F.coalesce(pairs, F.array().cast("array<string>"))))
    return F.transform(F.when((F.size(found) == 0) & (text != ""), F.array(text)).otherwise(found), lambda word: F.xxhash64(word))


def lexicon(documents: DataFrame) -> DataFrame:
    """Hashes (``term``) of the words in the band, counted over all documents (text).

    Every one of them is in at least ``RAREST`` of the documents, so there are at most the mean number of
    distinct words in a text divided by ``RAREST``, however many documents there are."""
    total = documents.count()
    counts = documents.select(F.explode_outer(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    return counts.where(F.col("term").isNotNull() & (F.col("n") >= max(2, RAREST * total)) & (F.col("n") <= max(2, COMMONEST * total))).select("term")


def _subsets(terms: Column) -> Column:
    """Sorted terms dealt into ``SUBSETS`` arrays by their first five bits, by quarters first; each stays sorted."""
    quarters = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda quarter: F.filter(terms, lambda term: F.shiftrightunsigned(term, 62) == quarter))
    numbers = F.sequence(F.lit(0), F.lit(SUBSETS // 4 - 1))

    def deal(quarter: Column, at: Column) -> Column:
        return F.transform(numbers, lambda i: F.filter(quarter, lambda term: F.shiftrightunsigned(term, 59) == at * (SUBSETS // 4) + i))

    return F.flatten(F.transform(quarters, deal))


def _digits(subsets: Column, thinning: int) -> Column:
    """Four hexadecimal digits for each subset: a hash of its terms in order, one term in 2 ** ``thinning``."""

    def digits(terms: Column) -> Column:
        return F.when(F.size(terms) == 0, _EMPTY).otherwise(F.lpad(F.hex(F.xxhash64(terms).bitwiseAND(F.lit(0xFFFF))), _DIGITS, "0"))

    mask = F.lit((1 << thinning) - 1)
    return F.array_join(F.transform(subsets, lambda terms: digits(F.filter(terms, lambda term: term.bitwiseAND(mask) == 0) if thinning else terms)), "")


def fingerprints(texts: DataFrame, known: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and the ``fingerprint`` of each text: four hexadecimal digits for each subset, zeros for
    an empty one. Equal texts have equal fingerprints; NULL is like an empty text, all zeros. A text
    without a ``known`` term has the hashes of all its terms instead, at the first thinning only.

    The distinct terms of a text are sorted, and each subset's terms are hashed in that order."""
    each = texts.select(*keys, F.explode_outer(terms(F.col(text))).alias("term"))
    kept = each.join(F.broadcast(known.withColumn("known", F.lit(True))), "term", "left")
    found = kept.groupBy(*keys).agg(F.max("known").alias("any_known"), F.collect_set(F.when(F.col("known"), F.col("term"))).alias("in_band"), F.collect_set("term").alias("all"))
    chosen = F.sort_array(F.when(F.col("any_known"), F.col("in_band")).otherwise(F.col("all")))
    dealt = found.select(*keys, "any_known", chosen.alias("chosen")).select(*keys, "any_known", _subsets(F.col("chosen")).alias("subsets"))
    thinner = [F.when(F.col("any_known"), _digits(F.col("subsets"), t)).otherwise(_EMPTY * SUBSETS) for t in THINNINGS[1:]]
    return dealt.select(*keys, F.concat(_digits(F.col("subsets"), THINNINGS[0]), *thinner).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the share of equal hashes among the subsets that one text fills at least, at the
    thinning where that share is highest; thinnings with fewer than eight such subsets count as if they had eight.
    Equal fingerprints have likeness 1."""
    shares = []
    for level in range(len(THINNINGS)):
        places = F.sequence(F.lit(level * SUBSETS * _DIGITS + 1), F.lit(((level + 1) * SUBSETS - 1) * _DIGITS + 1), F.lit(_DIGITS))
        pairs = F.transform(places, lambda i: F.struct(F.substr(a, i, F.lit(_DIGITS)).alias("a"), F.substr(b, i, F.lit(_DIGITS)).alias("b")))
        filled = F.filter(pairs, lambda p: (p["a"] != _EMPTY) | (p["b"] != _EMPTY))
        shares.append(F.size(F.filter(filled, lambda p: p["a"] == p["b"])) / F.greatest(F.size(filled), F.lit(8)))
    return F.when(a == b, 1.0).otherwise(F.greatest(*shares))


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``next_id`` and ``next_text``: the document after each one in descending order of
    doc_id, the first after the last. NULL texts become empty ones.

    Documents are dealt into ranges of ids with about 2000 documents each. Only the last one of a range needs a text from
    another range, that of the next range's first document."""
    high = documents.agg(F.max("doc_id")).first()[0]
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if high is None:
        return rows.select("doc_id", "text", F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"), F.lit(0).alias("section"))
    rows = with_section(rows, "doc_id", 2000)
    tops = rows.groupBy("section").agg(F.max("doc_id").alias("head_id"), F.max_by("text", "doc_id").alias("head"))
    below = F.lead("head_id").over(Window.orderBy(F.desc("section")))  # one narrow row for about 2000 documents
    links = tops.select("section", F.coalesce(below, F.lit(high)).alias("head_id"))
    heads = links.join(tops.drop("section"), "head_id")
    order = Window.partitionBy("section").orderBy(F.desc("doc_id"))
    inner = rows.select("*", F.lead("doc_id").over(order).alias("inner_id"), F.lead("text").over(order).alias("inner"))
    following = {"next_id": F.coalesce("inner_id", "head_id"), "next_text": F.coalesce("inner", "head")}
    return inner.join(heads, "section").withColumns(following).select("doc_id", "text", "next_id", "next_text", "section")
