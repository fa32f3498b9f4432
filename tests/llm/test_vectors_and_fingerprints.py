"""Vector codes, whitening and bit fingerprints, against direct computations over small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from skuline.llm import bit_fingerprints, queries, vector_codes, whitening

EMBEDDINGS = "vec_id long, embedding array<float>, label int, code string, error string, whitened int"


def made_up_vectors(n=300, size=32):
    """Coarse values, so that parts share prefixes and distances tie; some rows repeat or are unusable."""
    rng = np.random.default_rng(4)
    common = rng.integers(-40, 40, size) / 128
    rows = [(rng.integers(-6, 6, size) / 16 + common * rng.integers(-1, 2)).astype(np.float32).tolist() for _ in range(n)]
    rows[50:90] = [rows[3]] * 40
    rows[7], rows[8], rows[9], rows[10] = None, [*rows[8][:-1], None], [math.nan, *rows[9][1:]], [*rows[10][:-1], -math.inf]
    return [(1000 - 3 * i, row, None if i % 5 == 0 else i % 3, "x", "y", 0) for i, row in enumerate(rows)]


def whole(row):
    usable = row is not None and all(c is not None and math.isfinite(c) for c in row)
    return [math.floor(256 * c) for c in row] if usable else None


@pytest.fixture(scope="module")
def vectors_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("vectors")
    spark.createDataFrame(made_up_vectors(), EMBEDDINGS).repartition(5).write.parquet(str(folder / "embeddings.parquet"))
    return str(folder)


def test_vector_codes_equal_plain_computation(spark, vectors_dir):
    kept = sorted((i, x, label) for i, row, label, *_ in made_up_vectors() if (x := whole(row)))
    books = [[kept[e][1][2 * p : 2 * p + 2] for e in range(64)] for p in range(16)]

    def assign():
        found = []
        for _, x, _ in kept:
            distances = [[sum((a - b) ** 2 for a, b in zip(x[2 * p : 2 * p + 2], entry)) for entry in books[p]] for p in range(16)]
            found.append([(d.index(min(d)), min(d)) for d in distances])
        return found

    for _ in range(2):
        near = assign()
        for p in range(16):
            for e in range(64):
                members = [x[2 * p : 2 * p + 2] for (_, x, _), chosen in zip(kept, near) if chosen[p][0] == e]
                if members:
                    books[p][e] = [sum(values) // len(members) for values in zip(*members)]
    near, by_label = assign(), {}
    for (_, _, label), chosen in zip(kept, near):
        by_label[label] = by_label.get(label, 0) + sum(d for _, d in chosen)
    text = ",".join(str(v) for part in books for entry in part for v in entry)
    want = {
        (i, "".join(f"{e:02x}" for e, _ in chosen), sum(d for _, d in chosen), by_label[label], hashlib.sha256(text.encode()).hexdigest())
        for (i, _, label), chosen in zip(kept, near)
    }
    assert {tuple(r) for r in queries.embedding_codes(spark, vectors_dir).collect()} == want


def test_codes_lead_back_to_close_vectors(spark):
    vectors = spark.createDataFrame(made_up_vectors(), EMBEDDINGS)
    books = vector_codes.fit(vectors, parts=8)
    coded = vector_codes.with_codes(vectors, books)
    assert sorted(coded.columns) == sorted(vectors.columns)
    back = vector_codes.with_vectors(coded.withColumnRenamed("embedding", "original"), books).collect()
    for row in back:
        lost = sum((a - 256 * b) ** 2 for a, b in zip(whole(row.original), row.embedding))
        assert len(row.code) == 8 and round(lost) == row.error
    few = vector_codes.fit(vectors.limit(5), parts=8)
    assert few.entries.shape == (8, 5, 4)
    assert vector_codes.with_codes(vectors.limit(5), few).agg(F.sum("error")).first()[0] == 0
    none = vector_codes.fit(vectors.limit(0))
    assert vector_codes.with_codes(vectors.limit(0), none).count() == 0
    with pytest.raises(ValueError):
        vector_codes.fit(vectors, parts=5)


def test_nearest_entries_walk_in_pieces(monkeypatch):
    monkeypatch.setattr(vector_codes, "_NODES", 3)
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-4, 4, (500, 3)), rng.integers(-4, 4, (9, 3))
    near = vector_codes.nearest_entries(parts, entries)
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (near.entry[near.inverse] == distances.argmin(axis=1)).all()
    assert (near.distance[near.inverse] == distances.min(axis=1)).all()
    assert (near.parts[near.inverse] == parts).all() and (near.counts == np.bincount(near.inverse)).all()


def test_whitening_equals_plain_computation(spark, vectors_dir):
    kept = {i: x for i, row, *_ in made_up_vectors() if (x := whole(row))}
    fit = [list(x) for x in {tuple(x) for x in kept.values()}]
    n, sums = len(fit), [sum(values) for values in zip(*fit)]
    centred = [[Fraction(v) - Fraction(s, n) for v, s in zip(x, sums)] for x in fit]
    covariance = np.array([[float(sum(x[a] * x[b] for x in centred) / n) for a in range(32)] for b in range(32)])
    variances, directions = np.linalg.eigh(covariance)
    rows = queries.whitened_embeddings(spark, vectors_dir).collect()
    assert len(rows) == 4 * len(kept) and {(r.vec_id, r.component) for r in rows} == {(i, c) for i in kept for c in range(1, 5)}
    signs = {}
    for r in rows:
        x = kept[r.vec_id]
        assert r.n == n and r.deviation == sum((n * v - s) ** 2 for v, s in zip(x, sums))
        value = float((np.array(x) - np.array(sums) / n) @ directions[:, -r.component] / math.sqrt(variances[-r.component]))
        assert abs(abs(r.whitened) - abs(value)) < 1e-9
        if abs(value) > 1e-6:
            signs.setdefault(r.component, set()).add(r.whitened * value > 0)
        assert abs(r.explained - variances[-r.component] / np.trace(covariance)) < 1e-9 and r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_without_variance(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0], 0, "", "", 0), (2, [1.0, 2.0], 0, "", "", 0)], EMBEDDINGS)
    for some in (vectors, vectors.limit(0)):
        distinct = whitening.distinct_vectors(some)
        model = whitening.fit(distinct)
        assert model.explained() == [] and whitening.identity_error(distinct, model, 4) == 0
        assert [r.whitened for r in whitening.with_whitened(some, model, 4).collect()] == [[]] * some.count()


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_and_long_texts(monkeypatch):
    rng = random.Random(2)
    texts = ["", " \n", "One", "two  WORDS", "É é x y z", " ".join(f"w{rng.randrange(99)}" for _ in range(4000)), "a" * 9000 + " b c d", "x y " + "\t" * 5000 + "z", "x y" + " " * 99]
    for section in (1, 7, 1 << 20):
        monkeypatch.setattr(bit_fingerprints, "_SECTION", section)
        assert [bit_fingerprints.fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def plain_components(prints, distance):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= distance and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


@pytest.mark.parametrize("longest", [500, 3])
def test_components_of_close_fingerprints(spark, monkeypatch, longest):
    """Chains and clusters of made-up fingerprints; with ``longest`` 3, most lists are searched around their members."""
    monkeypatch.setattr(bit_fingerprints, "LONGEST", longest)
    rng = random.Random(8)
    prints = [0, 0, 1, 1 << 63, (1 << 64) - 1]
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 14)):
            prints.append(value)
            for bit in rng.sample(range(64), rng.randrange(4)):
                value ^= 1 << bit
    rng.shuffle(prints)
    signed = [(i, v - (1 << 64) if v >> 63 else v, 0) for i, v in enumerate(prints)]
    for distance in (0, 1, 2):
        found = bit_fingerprints.fingerprint_components(spark.createDataFrame(signed, "doc_id long, fingerprint long, component_id int"), distance)
        assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(plain_components(prints, distance)))


def test_every_division_of_bits_finds_all_pairs():
    """Whatever the counts say, fingerprints within two bits share a posting under the plan made from them."""
    rng = np.random.default_rng(6)
    for skew in (0.5, 0.05):
        bits = (rng.random((4000, 65)) < skew).astype(np.int64)
        bits[:, 1::2] = bits[:, :-1:2] ^ (rng.random((4000, 32)) < 0.02)
        bits[:, -1] = 1
        counts = bits.T @ bits
        for scale in (1, 10**6):
            plan = bit_fingerprints.plan_parts(counts * scale, 2)
            assert len({b for part, _ in plan for b in part}) == sum(len(part) for part, _ in plan)
            assert sum(units for _, units in plan) == 3
    assert sum(units for _, units in bit_fingerprints.plan_parts(np.zeros((65, 65), np.int64), 2)) == 3


def test_documents_with_nulls_and_without_rows(spark, tmp_path):
    texts = [None, "", "a b c d e f g", "A  b C d e f g", " ".join(map(str, range(400))), " ".join(map(str, range(401)))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    for name, some in (("all", docs), ("none", docs.limit(0))):
        some.write.parquet(str(tmp_path / name / "documents.parquet"))
    found = {r.doc_id: r for r in queries.near_fingerprint_groups(spark, str(tmp_path / "all")).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{plain_fingerprint(t):016x}" for i, t in enumerate(texts)}
    assert [found[i].component_id for i in range(len(texts))] == plain_components([plain_fingerprint(t) for t in texts], 2)
    assert queries.near_fingerprint_groups(spark, str(tmp_path / "none")).count() == 0
