"""Source divergence, benchmark passages and whitening against brute force, on small rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hirelake.llm import contamination, divergence, eigen, whitening

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hits string"


def sentence(rng: random.Random, n: int, vocabulary: int = 40) -> str:
    return " ".join(f"w{chr(97 + rng.randrange(vocabulary) % 26)}{'É' if rng.random() < .2 else 'x'}" for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    rows = [(k, sentence(rng, rng.randint(1, 80)), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "", None]), 3, "own") for k in range(90)]
    rows += [(7, "Wax wax", "en", "a", 0, None)] * 2 + [(None, None, "en", "a", None, None), (91, "", "xx", "a", 0, None), (92, "1 2", "xx", "b", 3, None),
                                                       (93, "wax " * 20_000, "en", "b", 80_000, None)]
    return spark.createDataFrame(rows, SCHEMA)


def expected_divergence(rows, min_docs, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for r in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r.text or "").translate(LOWER))
        lang, source = r.lang or "", r.source or ""
        groups.add((lang, source))
        docs[lang].update(set(terms))
        for key in ((lang, source), (lang,)):
            counts[key].update(terms)
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(key):
            total = sum(counts[key][t] for t in kept)
            return [1 + 10 ** 9 * (counts[key][t] + 2) // (total + 2 * len(kept)) for t in kept]

        mine = shares((lang, source))
        pairs = [(o, sum((p - q) ** 2 // (p + q) for p, q in zip(mine, shares((lang, o)), strict=True))) for lg, o in groups if lg == lang and o != source]
        terms = [(t, (p - q) ** 2 // (p + q)) for t, p, q in zip(kept, mine, shares((lang,)), strict=True) if p > q and counts[lang, source][t]]
        for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
            for rank, (item, value) in enumerate(sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit], 1):
                yield lang, source, part, item, value, rank


@pytest.mark.parametrize("sources_per_task", [64, 2])
def test_divergence_matches_brute_force(documents, monkeypatch, sources_per_task):
    monkeypatch.setattr(divergence, "SOURCES", sources_per_task)
    monkeypatch.setattr(divergence, "BITS", 8)
    found = divergence.audit_sources(documents, min_docs=5, top_terms=3).collect()
    assert sorted(map(tuple, found)) == sorted(expected_divergence(documents.collect(), 5, 3))


def test_empty_tables(documents):
    nothing = documents.limit(0)
    benchmark = documents.selectExpr("doc_id as item_id", "text")
    assert divergence.audit_sources(nothing).count() == 0
    assert contamination.find_contamination(nothing, benchmark).count() == 0
    assert contamination.find_contamination(documents, benchmark.limit(0)).filter("size(hits) > 0 or longest > 0").count() == 0
    assert whitening.whiten(documents.selectExpr("doc_id as vec_id", "array(1.0f) as embedding").limit(0)).count() == 0


def items():
    rng = random.Random(5)
    copied = [sentence(rng, rng.randint(1, 80)) for _ in range(3)]
    return [(1, copied[0]), (2, "Wax, wax."), (2, "other text"), (None, "wcx"), (10, None), (11, "?"), (9, sentence(rng, 30)), (9, sentence(rng, 30)), (12, "wax " * 15)]


@pytest.mark.parametrize("block_words", [1_000_000, 40])
def test_contamination_matches_brute_force(spark, documents, block_words):
    window, windows = 4, defaultdict(set)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    for item, text in items():
        w = words(text)
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[k:k + n])].add("" if item is None else str(item))
    expected = []
    for r in documents.collect():
        w, hits, found = words(r.text), set(), set()
        for n in range(1, window + 1):
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hits.update(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        expected.append((r.doc_id or 0, len(w), sorted(hits), sorted(found)))
    benchmark = spark.createDataFrame(items(), "item_id long, text string")
    got = contamination.find_contamination(documents, benchmark, window, block_words)
    assert got.columns.count("hits") == 1
    rows = [(r.doc_id or 0, r.n_words, r.hits, r["items"]) for r in got.collect()]
    assert sorted(rows) == sorted(expected)
    assert any(h for _, _, h, _ in expected) and not all(h for _, _, h, _ in expected)


def test_passages_are_cut_and_covered_documents_go(spark):
    passage = "one two three four five"
    rows = [(1, f"Clean start, {passage}; clean end of this text", "en", "a", 1, "x"), (2, passage, "en", "a", 1, "x"), (3, None, "en", "a", None, None), (4, "é clean", "en", "a", 7, None)]
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = contamination.decontaminate(spark.createDataFrame(rows, SCHEMA), benchmark, window=5)
    assert {r.doc_id: (r.text, r.n_chars, r.hits) for r in kept.collect()} == {
        1: ("Clean start, ; clean end of this text", 37, "x"), 3: (None, None, None), 4: ("é clean", 7, None)}


def test_whitening_matches_dense_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(0.3, 2, 12)).tolist()
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0] * 3]
    rows = list(enumerate(vectors + [vectors[0]] + odd))
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=5).toPandas()
    steps = np.floor(np.array(vectors + [vectors[0]]) * 64) + 1_000_000
    n, centred = len(steps), steps - steps.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    white = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(white.index) == list(range(n)) and set(found["n"]) == {n}
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    assert np.allclose(found["explained"][:5], values[::-1][:5] / values.sum()) and found["identity_error"].max() < 1e-9
    whole = [[int(x) for x in row] for row in steps]
    sums = [sum(column) for column in zip(*whole, strict=True)]
    exact = {k: sum((n * x - s) ** 2 for x, s in zip(row, sums, strict=True)) for k, row in enumerate(whole)}
    assert dict(zip(found["vec_id"], found["deviation"], strict=True)) == exact


def test_equal_vectors_have_no_components(spark):
    rows = [(k, [1.0, 2.0]) for k in range(4)]
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


@pytest.mark.parametrize("values", [[5.0] * 20 + [3.0] * 15 + [0.0] * 5, [1.0], [1e6, 1.0, 1e-3], list(range(1, 91))])
def test_largest_eigenpairs(values):
    n = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = eigen.largest(matrix, 32)
    expected = sorted((v for v in values if v), reverse=True)[:32]
    assert np.allclose(found, expected, rtol=1e-9)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12 * max(values) * n
