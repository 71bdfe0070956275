"""Operators over vectors, conversations and tokens, against brute force and exact round trips."""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import bpe, chat, lattice, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    rows = [(k, v.astype(np.float32).tolist(), k % 3) for k, v in enumerate(rng.standard_normal((600, 16)))]
    rows += [(600 + k, (np.array(rows[0][1]) + rng.normal(0, 0.1, 16)).astype(np.float32).tolist(), 0) for k in range(60)]
    rows += [(700 + k, rows[1][1], 1) for k in range(40)]
    rows += [(800, None, 1), (801, [0.0] * 16, 1), (802, [float("nan")] + [1.0] * 15, 1), (803, [None] + [1.0] * 15, 1), (804, rows[1][1], None)]
    return rows


def test_neighbours_match_brute_force(spark, vectors):
    found = neighbours.nearest_neighbours(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 20 == 0, k=10, block_rows=200, query_rows=20)
    lists = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        lists[r.query_id].append((r.vec_id, r.score))
    good = {v: np.array(e, float) for v, e, _ in vectors if v not in (800, 801, 802, 803)}
    hits = 0
    for query in (v for v in good if v % 20 == 0):
        best = sorted((-float(sum(a * b for a, b in zip(good[query], x, strict=True))), v) for v, x in good.items() if v != query)[:10]
        hits += len({v for _, v in best} & {v for v, _ in lists[query]})
        assert [s for _, s in lists[query]] == sorted((s for _, s in lists[query]), reverse=True)
    assert set(lists) == {v for v in good if v % 20 == 0}
    assert hits >= 0.95 * 10 * len(lists)


def test_chi_square_quantile():
    assert neighbours.chi_square_quantile(0.95, 10) == pytest.approx(18.307, abs=1e-3)


@pytest.mark.parametrize("block", [2048, 16])
def test_near_equal_vectors_match_brute_force(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK", block)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in lattice.near_equal_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()}
    good = [(v, np.array(e, float) / np.linalg.norm(e), c) for v, e, c in vectors if v not in (800, 801, 802, 803, 804)]
    links = {v: {w for w, y, d in good if w != v and c == d and x @ y >= 0.93} for v, x, c in good}
    assert sum(found[v][0] for v in links) >= 0.97 * sum(map(len, links.values()))
    assert all(found[v][0] <= len(links[v]) for v in links)
    assert {v: found[v] for v in range(700, 740)} == {v: (40, 1, False) for v in range(700, 740)}
    assert {v: found[v] for v in range(800, 805)} == {v: (0, v, True) for v in range(800, 805)}


def test_lattice_rounding_is_nearest():
    rng = np.random.default_rng(2)
    x = rng.normal(0, 2, (500, 8))
    point = lattice.nearest_lattice_point(x)
    around = lattice.shortest_vectors()
    assert len(around) == 240 and (point.sum(1) % 4 == 0).all()
    assert (((2 * x - point) ** 2).sum(1)[:, None] <= ((2 * x[:, None] - point[:, None] - around) ** 2).sum(2) + 1e-9).all()


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


TEXTS = ["", None, "Hello  world's 123 naïve 🎉\n\n  x", "a" * 3000, " ".join(["straße"] * 50), "\t \n", "ab" * 1500 + "c"]


def test_tokens_match_the_library(spark, tokenizers):
    import tiktoken

    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode, decode = bpe.encoder(spark, path), bpe.decoder(spark, path)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "k int, text string").withColumn("ids", encode("text"))
    for row in rows.select("text", "ids", decode("ids").alias("back")).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_conversations_come_back(spark, tokenizers):
    # The turns are made up; some hold the template's own control strings.
    turns = [(1, 1, "assistant", "<|end|> <\\|turn|> ok"), (1, 0, "user", "hi <|text|>"), (1, 2, None, None), (2, 0, "assistant", ""), (2, 1, "assistant", "é🎉"), (None, 0, "user", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(rows, os.path.join(tokenizers, "byte_bpe_50k.json")).collect()}
    assert chat.read_turns(found[1].formatted) == [("user", "hi <|text|>"), ("assistant", "<|end|> <\\|turn|> ok"), ("", "")]
    trained = lambda r: "".join(chat.unescape(r.formatted[s.start:s.end]) for s in r.loss_spans)
    assert trained(found[1]) == "<|end|> <\\|turn|> ok" and trained(found[2]) == "é🎉" and trained(found[None]) == ""
    assert all(len(r.loss_mask) == len(r.token_ids) for r in found.values())
