"""Nearest neighbours by inner product, from stable projections in a kd-tree.

Vectors get one more component that makes all lengths equal; the largest inner
product is then the smallest distance.  Gaussian projections to a few dimensions
keep distances in a known way: the squared projected distance over the true one
follows a chi-square law.  The rows are cut into blocks with a kd-tree over
their projections each.  A query meets every block, takes its leaves in the
order of projected distance, checks the true products, and stops when a point
as near as its present k-th neighbour would have been met with the wanted
probability.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.staging import staged
from hirelake.llm.vectors import inner, matrix, usable

LEAF = 128


def chi_square_quantile(probability: float, freedom: int) -> float:
    """By bisection over the series of the incomplete gamma function."""
    def below(x: float) -> float:
        a, x = freedom / 2, x / 2
        term = total = 1 / a
        k = a
        while term > total * 1e-14:
            k += 1
            term *= x / k
            total += term
        return total * math.exp(-x + a * math.log(x) - math.lgamma(a))

    low, high = 1e-9, 10.0 * freedom + 100
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Positions of the points per leaf; nodes are halved at the median of their widest side."""
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        node = todo.pop()
        if len(node) <= leaf:
            leaves.append(node)
            continue
        inside = points[node]
        side = int(np.argmax(inside.max(0) - inside.min(0)))
        order = np.argpartition(inside[:, side], len(node) // 2)
        todo += [node[order[len(node) // 2:]], node[order[:len(node) // 2]]]
    return leaves


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 projection: np.ndarray, longest: float, k: int, stop: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, id, inner product) of the k best of a block for each query, its own id left out."""
    distinct, member = np.unique(vectors, axis=0, return_inverse=True)
    member = member.reshape(-1)
    # Of equal vectors only the smallest k + 1 ids can be among the k nearest.
    order = np.lexsort((ids, member))
    first = np.searchsorted(member[order], np.arange(len(distinct) + 1))
    rank = np.arange(len(order)) - first[member[order]]
    order = order[rank <= k]
    first = np.searchsorted(member[order], np.arange(len(distinct) + 1))
    sizes = np.diff(first)

    extra = np.sqrt(np.maximum(longest ** 2 - (distinct ** 2).sum(1), 0))
    points = np.column_stack([distinct, extra]) @ projection
    asked = np.column_stack([queries, np.zeros(len(queries))]) @ projection
    length = (queries ** 2).sum(1)
    leaves = kd_leaves(points)
    low, high = (np.array([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))
    away = np.stack([(np.maximum(np.maximum(low - q, q - high), 0) ** 2).sum(1) for q in asked])
    turn = np.argsort(away, axis=1, kind="stable")
    best = np.full((len(queries), k + 1), -np.inf)
    chosen = np.full((len(queries), k + 1), -1)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        farthest = np.maximum(length[active] + longest ** 2 - 2 * best[active, -1], 0)
        going = away[active, turn[active, step]] <= stop * farthest
        active = active[going | np.isinf(farthest)]
        if not len(active):
            break
        leaf_of = turn[active, step]
        for leaf in np.unique(leaf_of):
            rows, inside = active[leaf_of == leaf], leaves[leaf]
            scores = np.column_stack([best[rows], queries[rows] @ distinct[inside].T])
            names = np.column_stack([chosen[rows], np.broadcast_to(inside, (len(rows), len(inside)))])
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
            best[rows], chosen[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    who, place = np.nonzero(chosen >= 0)
    vector = chosen[who, place]
    product = inner(queries[who], distinct[vector])
    times = sizes[vector]
    who, product = np.repeat(who, times), np.repeat(product, times)
    at = np.arange(len(who)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first[vector], times)
    found = ids[order[at]]
    other = found != query_ids[who]
    who, found, product = who[other], found[other], product[other]
    best_first = np.lexsort((found, -product, who))
    who, found, product = who[best_first], found[best_first], product[best_first]
    keep = np.arange(len(who)) - np.searchsorted(who, who) < k
    return who[keep], found[keep], product[keep]


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20, dimensions: int = 16,
                       probability: float = 0.98, block_rows: int = 8192, query_rows: int = 2048, seed: int = 11) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (inner product in double
    precision) of the ``k`` nearest other rows for every query row.

    ``embeddings`` has vec_id and embedding (all of one length).  Vectors that
    are null, zero or hold null or non-finite components take no part; ties go
    to the smaller vec_id; rows that repeat a vec_id count once, by the largest product.
    """
    rows = staged(embeddings.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                  .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")), "vectors")
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    total, asking, longest, width = rows.agg(
        F.count(F.lit(1)), F.count_if("asks"), F.sqrt(F.max(square)), F.max(F.size("embedding"))).head()
    blocks, query_blocks = max(1, -(-total // block_rows)), max(1, -(-asking // query_rows))
    projection = np.random.default_rng(seed).standard_normal(((width or 0) + 1, dimensions))
    stop = chi_square_quantile(probability, dimensions)

    every_query_block = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b")
    block = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(blocks)).cast("int").alias("b")
    query_block = F.pmod(F.xxhash64(F.lit(seed + 1), "vec_id"), F.lit(query_blocks)).cast("int").alias("q")
    points = rows.select("vec_id", "embedding", block, every_query_block)
    queries = rows.filter("asks").select("vec_id", "embedding", query_block, every_block)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        asked = right["vec_id"].to_numpy()
        if len(left) and len(right):
            who, found, product = search_block(left["vec_id"].to_numpy(), matrix(left["embedding"]), asked, matrix(right["embedding"]),
                                               projection, longest, k, stop)
        else:
            who, found, product = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return pa.table({"query_id": asked[who], "vec_id": found, "score": product})

    near = points.groupBy("b", "q").cogroup(queries.groupBy("b", "q")).applyInArrow(search, "query_id long, vec_id long, score double")
    once = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
