"""The functions that apply operators to whole tables, against plain Python over small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re

from skuline.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_of_every_document(spark, tmp_path):
    rng = random.Random(5)
    passages = [" ".join(f"word{rng.randrange(40)}" for _ in range(n)) for n in (9, 10, 25, 60, 1)]
    items = [*enumerate(passages), (10, passages[2]), (11, None), (12, "?!")]
    texts = [None, "", "...", passages[0].upper(), "a " + passages[1] + " b", passages[3] * 2, passages[3] + "; " + passages[2][3:]]
    texts += [" ".join(f"word{rng.randrange(60)}" for _ in range(rng.randrange(60))) + " é " + passages[i % 4] for i in range(20)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    documents.write.parquet(str(tmp_path / "documents.parquet"))

    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    got = {r.doc_id: r for r in queries.document_contamination(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for doc_id, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(got[doc_id]) == (doc_id, len(w), len(hit), len(found), digest, bool(hit)), doc_id


def test_pages_refer_to_the_first_of_equal_payloads(spark, tmp_path):
    long, short = "é" * 60, "a" * 99
    pages = {7: long, 3: long, 5: short, 6: short, 8: None, 9: "", 12: long}
    rows = [(k, f"https://shop.example/{k}", v) for k, v in pages.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    first = {7: 3, 12: 3}
    assert got == {
        k: (len((v or "").encode()), hashlib.sha256((v or "").encode()).hexdigest(), "revisit" if k in first else "response", first.get(k))
        for k, v in pages.items()
    }
