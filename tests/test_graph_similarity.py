"""Connected components and near-duplicate pairs against brute force."""

from __future__ import annotations

import random

from hirelake.operators import graph, similarity


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    edges += [(i, i + 1) for i in range(500, 560)]          # a long path
    edges += [(1000, j) for j in range(1001, 1100)]        # a hub
    edges += [(7, 7)]                                       # a self loop only
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    want = union_find(edges)
    assert got == want


def test_string_components(spark):
    df = spark.createDataFrame([("c:b", "h:x"), ("c:a", "h:x"), ("c:z", "h:y")], "u string, v string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert got["c:b"] == "c:a" and got["h:x"] == "c:a" and got["h:y"] == "c:z"


def _jaccard(a, b):
    sa, sb = similarity.shingle_hashes(a), similarity.shingle_hashes(b)
    if sa is None or sb is None:
        return None
    sa, sb = set(sa.tolist()), set(sb.tolist())
    return len(sa & sb) / len(sa | sb)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choice(vocab) for _ in range(120)) for _ in range(12)]
    docs = []
    for i, text in enumerate(base):
        words = text.split()
        docs.append(text)
        near = list(words)
        near[rng.randrange(len(near))] = "changed"
        docs.append(" ".join(near))                       # one word changed: similarity about 0.92
        far = list(words)
        for k in rng.sample(range(len(far)), 40):
            far[k] = "other"
        docs.append(" ".join(far))                        # many words changed
    docs += [docs[0], "too short text", docs[3].upper()]   # an exact copy, a short text, a case change
    rows = [(1000 + i, d) for i, d in enumerate(docs)]
    got = {(r["job_a"], r["job_b"]): r["similarity"]
           for r in similarity.near_duplicate_descriptions(
               spark.createDataFrame(rows, "job_id long, job_description string")).collect()}
    want = {}
    for i, (ja, da) in enumerate(rows):
        for jb, db in rows[i + 1:]:
            s = _jaccard(da, db)
            if s is not None and s >= 0.8:
                want[(ja, jb)] = s
    assert len(set(want) & set(got)) >= 0.95 * len(want)
    assert all(abs(got[k] - _jaccard(dict(rows)[k[0]], dict(rows)[k[1]])) < 1e-12 for k in got)
    assert all(v >= 0.7 for v in got.values())
