"""Operators that read whole texts, against direct computations over small made-up tables."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skuline.llm import byte_pair_encoding, decontamination, language_classifier, lexicon_fingerprints, near_duplicates, quality_classifier, repeated_passages
from skuline.llm.id_sections import with_section

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents(spark, texts):
    """Made-up documents; a column that clashes with names an operator adds rides along."""
    return spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")


def prose(seed, n, vocabulary=2000):
    """Made-up words in random order."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_equal_the_tokenizer_library(spark, ranks_path):
    tiktoken = pytest.importorskip("tiktoken")
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    parts = [*" \n\t'strevlaéß9½!.　\u0085", "'s", "'re", "'ll", " '", "hello", " World", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(500)] + [None, "", "a" * 30000, " " * 9000 + "x", "é" * 300]
    name = byte_pair_encoding.share_ranks(spark, ranks_path)
    rows = byte_pair_encoding.with_decoded(byte_pair_encoding.with_tokens(documents(spark, texts), name), name).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.tokens.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_contaminated_spans_and_removal(spark):
    item, short = prose(1, 14), ["only", "three", "words"]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "Only three WORDS!"), (3, None), (4, "...")], "item_id int, text string")
    texts = [
        " ".join(prose(2, 30) + item[2:13] + prose(3, 5)),
        " ".join(item[:9] + ["gap"] + item[9:]),
        "We saw ONLY, three - words.",
        None,
        "",
        " ".join(prose(4, 9000) + item[:10]),
    ]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in decontamination.contaminated_spans(docs, benchmark).collect()}
    assert {k: ([tuple(s) for s in v.spans], v["items"]) for k, v in found.items()} == {
        0: ([(30, 10), (31, 10)], [1]), 2: ([(2, 3)], [2]), 5: ([(9000, 10)], [1])
    }
    assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()) == [1, 3, 4]
    kept = {r.doc_id: r.text for r in decontamination.without_contaminated(docs, benchmark, keep_rest=True).collect()}
    assert kept[2] == "We saw." and kept[0] == " ".join(prose(2, 30) + prose(3, 5)) and kept[1] == texts[1] and kept[3] is None
    assert decontamination.contaminated_spans(docs, benchmark.limit(0)).count() == 0
    assert decontamination.contaminated_spans(docs.limit(0), benchmark).count() == 0


def test_short_benchmark_items_leave_clean_documents(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, "Yes"), (2, "the capital"), (3, item)], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["Yes, we went to the capital by train last week.", "The capital? Yes!", f"He counted {item} and stopped.", "nothing of it", None]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, texts), str(tmp_path)).collect()
    assert sorted(r.text or "" for r in kept) == ["", texts[0], texts[3]]


def edited(words, changes, seed):
    rng, out = random.Random(seed), list(words)
    for i in rng.sample(range(len(out)), changes):
        out[i] = f"new{rng.randrange(10**6)}"
    return out


@pytest.mark.parametrize("block", [1000, 40])
def test_near_duplicate_components_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    base, texts = prose(1, 120), [None, "", "one", "ONE", "two words", "two  words\n"]
    texts += [" ".join(edited(base, k % 7, k)) for k in range(1100)]  # more than one block of near copies
    texts += [" ".join(prose(k, 40)) for k in range(100, 140)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_components(documents(spark, texts), 3, 85).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and find(i) != find(j) and 100 * common >= 85 * (len(a) + len(sets[j]) - common):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    assert got == {i: (len(s), find(i)) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_components(documents(spark, texts).limit(0)).count() == 0


def test_comparisons_grow_with_near_copies(spark, monkeypatch):
    """Twice as many near copies give about twice as many rows to compare, in one group."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    written, base = [], prose(1, 120)
    keep = near_duplicates.stored

    def counted(df, purpose):
        found = keep(df, purpose)
        written.extend([found.count()] if purpose == "comparisons" else [])
        return found

    monkeypatch.setattr(near_duplicates, "stored", counted)
    totals = []
    for n in (1000, 2000):
        written.clear()
        docs = documents(spark, [" ".join(edited(base, k % 4, k)) for k in range(n)])
        assert near_duplicates.near_duplicate_components(docs, 3, 80).select("component_id").distinct().count() == 1
        totals.append(sum(written))
    assert totals[1] < 2.6 * totals[0]


def test_repeated_passages_equal_brute_force(spark):
    passage, copy = prose(1, 60), " ".join(prose(9, 70))
    texts = [" ".join(prose(k, 80) + passage[k : 60 - k] + prose(k + 50, 30)) for k in range(2, 8)]
    texts += [copy, copy, None, "", "short", " ".join(["same"] * 130), " ".join(prose(30, 200))]
    docs = documents(spark, texts)
    seen, repeated = {}, {}
    words = [(t or "").split() for t in texts]
    for i, own in enumerate(words):
        for at in range(len(own) - 49):
            seen.setdefault(tuple(own[at : at + 50]), []).append((i, at))
    for places in seen.values():
        for i, at in places if len(places) > 1 else []:
            repeated.setdefault(i, set()).update(range(at, at + 50))
    got = {}
    for r in repeated_passages.repeated_passages(docs).collect():
        got.setdefault(r.doc_id, set()).update(range(r.first_word, r.end_word))
    assert got == repeated
    kept = {r.doc_id: r.text for r in repeated_passages.without_repeated_passages(docs).collect()}
    assert 7 not in kept and kept[6] == copy and kept[0] == texts[0] and kept[8] is None and kept[12] == texts[12]
    assert kept[1] == " ".join(prose(3, 80) + prose(53, 30))
    assert kept[11] == "same " * 50


def test_refrains_keep_their_first_place(spark):
    refrain, other = prose(5, 9), prose(6, 60)
    texts = [
        " ".join(other),
        " ".join(refrain * 12),
        " ".join(prose(7, 20) + refrain * 12 + other + prose(8, 20)),
        " ".join(prose(60, 70) + ["between"] + prose(60, 70) + ["end"]),
    ]
    docs = documents(spark, texts).withColumn("n_chars", F.lit(0))
    kept = {r.doc_id: r for r in repeated_passages.without_repeated_passages(docs).collect()}
    assert kept[0].text == texts[0] and kept[1].text == " ".join((refrain * 12)[:58]) + " "
    assert kept[2].text == " ".join(prose(7, 20) + prose(8, 20))
    assert kept[3].text == " ".join(prose(60, 70) + ["between", "end"]) and kept[3].n_chars == len(kept[3].text)


def test_sorted_suffixes_with_equal_neighbours():
    rng = np.random.default_rng(3)
    suffixes = np.sort(rng.integers(0, 300, 400))
    rows = pa.RecordBatch.from_arrays([pa.array(np.arange(400)), pa.array(np.arange(400, dtype=np.int32)), pa.array(suffixes)], ["doc_id", "place", "suffix"])
    values, counts = np.unique(suffixes, return_counts=True)
    repeated = set(np.flatnonzero(np.isin(suffixes, values[counts > 1])).tolist())
    for size in (1, 7, 400):
        batches = [rows.slice(i, size) for i in range(0, 400, size)] + [rows.slice(0, 0)]
        found = [i for batch in repeated_passages.with_equal_neighbours(iter(batches)) for i in batch["doc_id"].to_pylist()]
        assert found == sorted(repeated | {0, 399})
    assert sum(batch.num_rows for batch in repeated_passages.with_equal_neighbours(iter([]))) == 0


def test_fingerprints(spark):
    texts = [" ".join(prose(k, 150, 4000)) for k in range(200)] + [None, "", " ".join(prose(3, 150, 4000))]
    texts.append(" ".join(prose(3, 150, 4000)[:110] + prose(999, 40, 4000)))
    docs = documents(spark, texts)
    rows = lexicon_fingerprints.fingerprints(docs, lexicon_fingerprints.lexicon(docs), ["doc_id"], "text")
    prints = {r.doc_id: r.fingerprint for r in rows.collect()}
    assert prints[202] == prints[3] and prints[200] == prints[201] and len(prints) == len(texts)
    pairs = spark.createDataFrame([(prints[3], prints[202]), (prints[3], prints[203]), (prints[3], prints[4])], "a string, b string")
    same, near, far = [r[0] for r in pairs.select(lexicon_fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == 1.0 and near > 0.25 > 0.15 > far
    following = {r.doc_id: r.next_id for r in lexicon_fingerprints.with_next_text(docs).collect()}
    assert following == {i: i - 1 if i else len(texts) - 1 for i in range(len(texts))}


def test_fingerprints_of_texts_without_usable_terms(spark):
    """Invented sentences in scripts without spaces, and texts whose words no other document has."""
    chinese = ["今天的天气非常好我们去公园散步", "这家商店的台灯已经全部卖完了请明天再来", "这家商店的台灯已经全部卖完了请后天再来"]
    texts = [*chinese, "?!", "...", "lonely", "solitary", "", None, chinese[0]]
    docs = documents(spark, texts)
    prints = {r.doc_id: r.fingerprint for r in lexicon_fingerprints.fingerprints(docs, lexicon_fingerprints.lexicon(docs).limit(0), ["doc_id"], "text").collect()}
    assert len(set(prints.values())) == len(texts) - 2 and prints[0] == prints[9] and prints[7] == prints[8]
    pairs = spark.createDataFrame([(prints[0], prints[1]), (prints[1], prints[2]), (prints[3], prints[4]), (prints[5], prints[6])], "a string, b string")
    other, near, marks, single = [r[0] for r in pairs.select(lexicon_fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near > 0.5 and other < 0.2 and marks == single == 0.0


@pytest.mark.parametrize("ids", [[*range(5000), 10**17], [-(10**17), *range(5000)], [*range(2500), *range(10**12, 10**12 + 2500)], [7]])
def test_sections_hold_few_rows_wherever_ids_lie(spark, ids):
    rows = sorted((r.id, r.section) for r in with_section(spark.createDataFrame([(i,) for i in ids], "id long"), "id", 100).collect())
    sections = [section for _, section in rows]
    assert sections == sorted(sections) and max(map(sections.count, set(sections))) <= 200


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    model = quality_classifier.fit(docs, labels.where(~held))
    scored = quality_classifier.with_scores(docs, model).join(labels.where(held), "doc_id")
    right = scored.select(F.avg(((F.col("quality_score") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    odd = pa.array([None, "", "x" * 100_000], pa.string())
    assert all(0 <= s <= 1 for s in model.score(odd))
    assert quality_classifier.fit(docs, labels.limit(0)).score(odd).tolist() == [0.5] * 3


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    model = language_classifier.fit(docs.where(~held))
    found = language_classifier.with_language(docs.where(held), model)
    assert found.where("lang is not null").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language_classifier.with_language(documents(spark, [None, "", "12 + 3"]), model).collect()
    assert [(r.lang_pred, r.lang_score) for r in odd] == [("und", 0.0)] * 3


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_spans_equal_a_plain_scan(spark, monkeypatch, broadcast_bytes):
    """Every window of every item, looked for at every word; a line that all items share among them."""
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    line = prose(90, 12)
    items = {i: (line if i % 2 else []) + prose(i, 8 + i % 5) for i in range(40)}
    texts = [prose(100 + i, 30) + items[i][i % 3 :] + prose(200 + i, 9) + (line[1:11] if i % 4 == 0 else []) for i in range(40)]
    windows = {}
    for item, found in items.items():
        for at in range(max(1, len(found) - 9)):
            windows.setdefault(tuple(found[at : at + 10]), set()).add(item)
    expected = {}
    for doc, text in enumerate(texts):
        hits = [(at, len(w), i) for at in range(len(text)) for n in (8, 9, 10) for w in [tuple(text[at : at + n])] if len(w) == n for i in windows.get(w, ())]
        if hits:
            expected[doc] = (sorted({h[:2] for h in hits}), sorted({h[2] for h in hits}))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id int, text string")
    rows = decontamination.contaminated_spans(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert {r.doc_id: ([tuple(s) for s in r.spans], r["items"]) for r in rows} == expected


def test_fingerprint_hashes_sorted_distinct_terms(spark):
    """Computed anew for each subset from the terms that a text shares with the lexicon, whatever their order and number."""
    texts = [" ".join(prose(7, 60)), " ".join(reversed(prose(7, 60) * 2)), " ".join(prose(8, 60)), "", None]
    docs = documents(spark, texts)
    terms = docs.select("doc_id", F.explode(lexicon_fingerprints.terms(F.col("text"))).alias("term"))
    known = terms.where("term % 3 != 0").select("term").distinct()
    found = {r.doc_id: r.fingerprint for r in lexicon_fingerprints.fingerprints(docs, known, ["doc_id"], "text").collect()}
    kept = {r.doc_id: r.terms for r in terms.join(known, "term").groupBy("doc_id").agg(F.collect_set("term").alias("terms")).collect()}
    subsets = [
        (doc, number, sorted(t for t in kept.get(doc, []) if (t % 2**64) >> 59 == number % 32 and t % 2 ** (3 * (number // 32)) == 0))
        for doc in range(5) for number in range(96)
    ]
    hashed = spark.createDataFrame(subsets, "doc long, number int, terms array<long>").select("doc", "number", "terms", F.xxhash64("terms").alias("hash"))
    digits = {(r.doc, r.number): f"{r.hash % 2**16:04x}" if r.terms else "0000" for r in hashed.collect()}
    assert {doc: text.lower() for doc, text in found.items()} == {doc: "".join(digits[doc, n] for n in range(96)) for doc in range(5)}
    assert found[0] == found[1] != found[2]


def test_sample_takes_the_lowest_hashes_of_each_label(spark):
    labelled = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "rare").when(F.col("id") % 10 < 9, "common").alias("label"))
    found = {tuple(r) for r in quality_classifier.labelled_sample(labelled, "label", 500).collect()}
    hashed = labelled.where("label is not null").withColumn("hash", F.xxhash64("doc_id")).orderBy("hash").collect()
    assert found == {(r.doc_id, r.label) for value in ("rare", "common") for r in [r for r in hashed if r.label == value][:500]}
    assert quality_classifier.labelled_sample(labelled.limit(0), "label", 500).count() == 0


def test_unrelated_members_of_a_long_list_never_meet_in_one_comparison(spark, monkeypatch):
    """Texts that share half of their words fill long lists, but hardly any two of them are near copies."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    largest, keep = [], near_duplicates.stored

    def counted(df, purpose):
        out = keep(df, purpose)
        if purpose == "comparisons":
            largest.append(max([r[1] for r in out.distinct().groupBy("comparison").count().collect()], default=0))
        return out

    monkeypatch.setattr(near_duplicates, "stored", counted)
    shared = " ".join(f"s{i}" for i in range(80))
    texts = [f"{shared} " + " ".join(f"t{n}x{i}" for i in range(40)) for n in range(300)] + [f"{shared} " + " ".join(f"t7x{i}" for i in range(39))]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(documents(spark, texts), 3, 85).collect()}
    first = min(got)
    assert {d - first: c - first for d, c in got.items() if d != c} == {300: 7}
    assert 0 < max(largest) <= 3.5 * near_duplicates.BLOCK
