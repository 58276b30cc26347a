"""Vector codes, importance resampling and source mixing against plain versions on small rows built here, odd ones included."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from drainwatch.llm import importance
from drainwatch.llm.importance import Runs, draw_like_target
from drainwatch.llm.mixing import mix_sources, mixed_texts
from drainwatch.llm.training import labelled_documents
from drainwatch.llm.vector_codes import books_digest, compress_vectors, with_label_error

#: Made-up texts for the tests.
TEXTS = [" ".join(f"W{(i * 7 + k * k) % 61}" for k in range(5 + 9 * (i % 11))) for i in range(150)]
TEXTS += [None, "", " \n ", "one", "Été-ß \U0001f600 x", "a\x00b\x7fc", "spam " * 3000, "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    names = ["b", "a", None, "é", "hot", "hot", "hot"]
    rows = [(i, t, names[i % 7], 1, 2.0, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id " * 30, "", 1, 2.0, "x")], "doc_id bigint, text string, source string, size int, target double, spread string")


def words(text, pattern="[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"):
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("part", [1 << 20, 50])
@pytest.mark.parametrize("longest", [1, 2])
def test_draw_like_target(spark, docs, monkeypatch, longest, part):
    monkeypatch.setattr(importance, "LONG_TEXT", part)
    target = ["w1 w4 w9", None, "one x", "w1 w1"]
    found = draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), runs=Runs(longest, 1000)).collect()

    def buckets(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % 1000 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    s, t = Counter(b for _, x in rows for b in buckets(x)), Counter(b for x in target for b in buckets(x))
    all_s, all_t = s.total() + 1000, t.total() + 1000
    expected = []
    for doc_id, text in rows:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in buckets(text))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, len(words(text)), len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    assert Counter(tuple(r)[:5] for r in found) == Counter(expected)
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [tuple(r) for r in drawn] == [(*r, k + 1) for k, r in enumerate(long[: len(long) // 10])]


def shared_out(sizes, weights, most):
    """Share all words by weight and pass the excess on until no target is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        level = (sum(sizes.values()) - sum(most * sizes[s] for s in full)) / (sum(w for s, w in weight.items() if s not in full) or 1)
        target = {s: most * sizes[s] if s in full else level * weight[s] for s in names}
        above = {s for s in names if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_sources(spark, docs):
    mix = mix_sources(docs, levels=3, blocks_per_shard=8)
    rows = mix.collect()
    sizes = defaultdict(int)
    for row in docs.collect():
        sizes[row["source"]] += len(words(row["text"], r"[^\x20\x09-\x0D]+"))
    target = shared_out(sizes, (5, 2, 1), 3)
    assert len(rows) == docs.count()
    taken, shards = Counter(), Counter()
    for row in rows:
        length = sum(p["length"] for p in row["pieces"])
        assert length <= 3 * row["size"] and row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(target[row["source"]])
        taken[row["source"]] += length
        shards.update({p["shard"]: p["length"] for p in row["pieces"]})
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert set(shards) <= set(range(8)) and len(shards) > 4
    again = mix_sources(docs.repartition(3), levels=3, blocks_per_shard=8).collect()
    assert Counter(map(str, again)) == Counter(map(str, rows))
    texts = mixed_texts(docs, mix).collect()
    assert sum(len(words(r["text"], r"[^\x20\x09-\x0D]+")) for r in texts) == sum(taken.values())


def test_compress_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(700, 8)) + rng.integers(0, 4, (700, 1)), 2).astype(np.float32)
    vectors[40:60] = vectors[3]  # copies, so that entries tie
    rows = [(i * 3, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    odd = [(1, None, 1), (2, [None] * 8, 1), (4, [float("nan")] * 8, 0), (5, [float("inf")] * 8, 0)]
    frame = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<float>, label int").repartition(2)
    coded, books = compress_vectors(frame, entries=40)
    found = {r["vec_id"]: r for r in with_label_error(coded).collect()}

    ints = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    plain, codes, error = [], [], np.zeros(len(ints), np.int64)
    for p in range(4):
        x = ints[:, 2 * p : 2 * p + 2]
        book = x[:40].copy()
        for _ in range(4):
            near = ((x[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            book = np.array([x[near == k].sum(axis=0) // (near == k).sum() if (near == k).any() else book[k] for k in range(40)])
        near = ((x[:, None] - book) ** 2).sum(axis=2)
        plain.append(book)
        codes.append(near.argmin(axis=1))
        error += near.min(axis=1)
    assert books_digest(books) == books_digest(plain)
    assert len(found) == len(rows)
    by_label = Counter()
    for (_, _, label), e in zip(rows, error.tolist(), strict=True):
        by_label[label] += e
    for i, (vec_id, _, label) in enumerate(rows):
        assert (found[vec_id]["code"], found[vec_id]["error"]) == ("".join(f"{c[i]:02x}" for c in codes), error[i])
        assert found[vec_id]["label_error"] == by_label[label]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert draw_like_target(none, none).count() == mix_sources(none).count() == 0
    coded, books = compress_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"))
    assert with_label_error(coded).count() == 0 and books == []


def test_samples_ignore_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 7, 8), (2, None, 7, 8)], "doc_id bigint, text string, label int, _id int")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int")
    assert [tuple(r) for r in labelled_documents(docs, labels, "quality").collect()] == [(1, "a b", 1)]
