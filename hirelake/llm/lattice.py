"""Near-equal embeddings by lattice hashing.

A table projects unit vectors twice to eight dimensions and rounds them to the E8
lattice, whose cells are nearly round.  A vector is stored under its own pair of
lattice points and asks at neighbouring cells as well, the nearest to its
projection.  Vectors that meet are compared by their exact cosine.

Equal vectors are one node with a weight.  The members of a cell are compared by
matrix products in blocks, every pair of blocks a task, and a pair that meets in
several tables is counted in the first only; so the number of links is exact
for the pairs found and no pair is ever written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.hashing import mix
from hirelake.llm.staging import staged
from hirelake.llm.vectors import inner, matrix, usable
from hirelake.operators.graph import connected_components

#: Members of a cell that one task compares with as many others.
BLOCK = 2048
#: Members of a block whose pairs are held at once.
SLAB = 128


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 for every row, in halves (twice the coordinates).

    E8 is D8 (integers with an even sum) together with D8 shifted by one half."""
    def even(y: np.ndarray) -> np.ndarray:
        rounded = np.rint(y)
        odd = rounded.sum(1) % 2 != 0
        off = y - rounded
        worst = np.argmax(np.abs(off), axis=1)
        at = np.flatnonzero(odd)
        rounded[at, worst[at]] += np.where(off[at, worst[at]] >= 0, 1, -1)
        return rounded

    whole, half = even(x), even(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.rint(np.where(nearer[:, None], half, whole) * 2).astype(np.int64)


def shortest_vectors() -> np.ndarray:
    """The 240 vectors from a lattice point to its neighbours, in halves."""
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (2, -2) for b in (2, -2)]
    whole = np.zeros((len(pairs), 8), np.int64)
    for row, (i, j, a, b) in enumerate(pairs):
        whole[row, i], whole[row, j] = a, b
    signs = np.array([[1 if k >> i & 1 else -1 for i in range(8)] for k in range(256)])
    return np.vstack([whole, signs[(signs < 0).sum(1) % 2 == 0]])


def _folded(start: int, points: np.ndarray) -> np.ndarray:
    total = np.full(points.shape[:-1], start, np.uint64)
    for k in range(8):
        total = mix(total * np.uint64(31) + points[..., k].astype(np.uint64))
    return total


def lattice_cells(vectors: np.ndarray, tables: int, scale: float, probes: int, seed: int) -> np.ndarray:
    """(rows, tables, 1 + 2 * probes) cell hashes.

    A cell is a pair of lattice points from two projections.  The own cell comes
    first, then those with one of the two points moved to a near neighbour."""
    projections = np.random.default_rng(seed).standard_normal((tables, 2, vectors.shape[1], 8)) / scale
    around, out = shortest_vectors(), np.zeros((len(vectors), tables, 1 + 2 * probes), np.uint64)
    for t in range(tables):
        own, moved = [], []
        for side in range(2):
            x = vectors @ projections[t, side]
            point = nearest_lattice_point(x)
            # The neighbour whose direction agrees most with the offset inside the cell is the nearest.
            best = np.argpartition(-((2 * x - point) @ around.T), probes, axis=1)[:, :probes]
            own.append(_folded(2 * t + side, point)[:, None])
            moved.append(_folded(2 * t + side, point[:, None, :] + around[best]))
        pairs = [(own[0], own[1]), (moved[0], own[1]), (own[0], moved[1])]
        out[:, t] = np.concatenate([mix(a * np.uint64(31) + b) for a, b in pairs], axis=1)
    return out


def _compare(vectors: np.ndarray, own: np.ndarray, asked: np.ndarray, left: np.ndarray, right: np.ndarray, table: int,
             threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (left x right) above the threshold that meet in ``table`` and in none before it."""
    cosines = vectors[left] @ vectors[right].T
    i, j = np.nonzero(cosines >= threshold - 1e-9)
    close = cosines[i, j] < threshold + 1e-9
    i, j = left[i], right[j]
    keep = i != j
    # Next to the threshold the order of summation matters.
    keep[close] &= inner(vectors[i[close]], vectors[j[close]]) >= threshold
    i, j = i[keep], j[keep]
    for t in range(table):
        before = (asked[i, t] == own[j, t, None]).any(1) | (asked[j, t] == own[i, t, None]).any(1)
        i, j = i[~before], j[~before]
    return i, j


def near_equal_vectors(embeddings: DataFrame, threshold: float = 0.93, tables: int = 16, scale: float = 1.5, probes: int = 2,
                       seed: int = 5) -> DataFrame:
    """One row per input row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable) and kept (vec_id = component_id).

    Rows are linked if their labels are equal and not null and their cosine, in
    double precision, is at least ``threshold``.  Vectors that are null, zero or
    hold null or non-finite components link with nothing.  Rows that repeat a
    vec_id are rows of their own.  A pair at the threshold is found with a
    probability of 0.98, one of cosine 0.98 practically always.
    """
    width = 1 + 2 * probes
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    linkable = usable(F.col("embedding")) & F.col("label").isNotNull()
    node = F.when(linkable, F.unhex(F.md5(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")))))
    named = staged(rows.withColumn("node", node), "vectors")
    nodes = named.filter("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("weight"))

    def place(batches):
        for batch in batches:
            vectors = matrix(batch["embedding"])
            vectors = vectors / np.sqrt(inner(vectors, vectors))[:, None]
            cells = lattice_cells(vectors, tables, scale, probes, seed).view(np.int64).reshape(len(batch), tables * width)
            offsets = pa.array(np.arange(len(batch) + 1) * cells.shape[1], pa.int32())
            units = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * vectors.shape[1], pa.int32()), pa.array(vectors.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["label"].cast(pa.int64()), batch["weight"], units,
                                              pa.ListArray.from_arrays(offsets, pa.array(cells.reshape(-1)))],
                                             ["node", "label", "weight", "unit", "cells"])

    placed = staged(nodes.mapInArrow(place, "node binary, label long, weight long, unit array<double>, cells array<long>"), "cells")
    # A row per cell of a node; only cells with an owner and another member lead to comparisons.
    seen = placed.select("node", "label", F.posexplode("cells").alias("at", "cell")).withColumn("own", F.col("at") % width == 0)
    busy = seen.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("members"), F.count_if("own").alias("owners")).filter("members > 1 and owners > 0")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    meeting = (seen.join(busy, ["label", "cell"]).withColumn("blocks", blocks)
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(
                   F.least(x, F.col("block")).alias("a"), F.greatest(x, F.col("block")).alias("b"))))))
    total = max(1, busy.agg(F.sum("members")).head()[0] or 0)
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("label", "cell"), F.lit(max(1, total // (4 * BLOCK))))).otherwise(F.xxhash64("label", "cell", "pair"))
    dealt = meeting.withColumn("task", task).select("task", "node", "label", "cell", "own", "pair.a", "pair.b", "block", (F.col("at") / width).cast("int").alias("table"))
    grouped = dealt.join(placed.select("node", "weight", "unit", "cells"), "node")

    def compare(table: pa.Table) -> pa.Table:
        names, first, member = np.unique(np.array(table["node"].to_pylist(), dtype="S16"), return_index=True, return_inverse=True)
        member = member.reshape(-1)
        one = table.take(pa.array(first))
        vectors, weight = matrix(one["unit"]), one["weight"].to_numpy()
        asked = matrix_of_longs(one["cells"]).reshape(len(one), tables, width)
        own = asked[:, :, 0]
        keys = [table[c].to_numpy() for c in ("label", "cell", "a", "b")]
        block, owner, which = table["block"].to_numpy(), table["own"].to_numpy(), table["table"].to_numpy()
        order = np.lexsort(keys[::-1])
        changed = np.zeros(len(order), bool)
        for key in keys:
            changed[1:] |= key[order][1:] != key[order][:-1]
        counts, edges = np.zeros(len(one), np.int64), []
        for group in np.split(order, np.flatnonzero(changed)):
            a, b, t = keys[2][group[0]], keys[3][group[0]], int(which[group[0]])
            left, right = (group, group) if a == b else (group[block[group] == a], group[block[group] == b])
            if not owner[group].any() or len(group) < 2:
                continue
            for some in np.split(left, range(SLAB, len(left), SLAB)):
                i, j = _compare(vectors, own, asked, member[some], member[right], t, threshold)
                meets = (asked[i, t] == own[j, t, None]).any(1) | (asked[j, t] == own[i, t, None]).any(1)
                here = keys[1][group[0]]
                # The cell in which a pair counts: the first owner's that the other one asks at.
                mine = np.where((asked[j, t] == own[i, t, None]).any(1), own[i, t], own[j, t])
                both = (asked[j, t] == own[i, t, None]).any(1) & (asked[i, t] == own[j, t, None]).any(1)
                mine = np.where(both, np.minimum(own[i, t], own[j, t]), mine)
                good = meets & (mine == here)
                i, j = i[good], j[good]
                np.add.at(counts, i, weight[j])
                if a != b:
                    np.add.at(counts, j, weight[i])
                if len(i):
                    edges.append(_spanning(i, j))
        linked = np.flatnonzero(counts)
        u = np.concatenate([e[0] for e in edges]) if edges else np.zeros(0, np.int64)
        v = np.concatenate([e[1] for e in edges]) if edges else np.zeros(0, np.int64)
        ids = one["node"].combine_chunks()
        return pa.table({"u": pa.concat_arrays([c for x in (ids.take(pa.array(linked)), ids.take(pa.array(u))) for c in _chunks(x)]) if len(linked) + len(u) else pa.array([], pa.binary()),
                         "v": pa.concat_arrays([pa.nulls(len(linked), pa.binary()), *_chunks(ids.take(pa.array(v)))]),
                         "n": pa.array(np.r_[counts[linked], np.zeros(len(u), np.int64)])})

    found = staged(grouped.groupBy("task").applyInArrow(compare, "u binary, v binary, n long"), "links")
    counts = found.filter("v is null").groupBy(F.col("u").alias("node")).agg(F.sum("n").alias("others"))
    classes = connected_components(found.filter("v is not null").select("u", "v"))
    weights = placed.select("node", "weight")
    every = (named.select("vec_id", "node").join(weights, "node", "left").join(counts, "node", "left").join(classes, "node", "left")
             .withColumn("class", F.coalesce("component", "node")))
    smallest = every.filter("class is not null").groupBy("class").agg(F.min("vec_id").alias("low"))
    component = F.coalesce("low", "vec_id")
    return every.join(smallest, "class", "left").select(
        "vec_id", (F.coalesce("weight", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _chunks(column: pa.Array | pa.ChunkedArray) -> list[pa.Array]:
    return column.chunks if isinstance(column, pa.ChunkedArray) else [column]


def matrix_of_longs(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks])
    return flat.to_numpy().reshape(len(column), -1)


def _spanning(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few of the pairs that connect all that the pairs connect."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    # One pair per member with its smallest partner joins most of them at once.
    low = np.full(max(i.max(), j.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(low, i, j)
    np.minimum.at(low, j, i)
    chosen = []
    star = np.flatnonzero(low < np.iinfo(np.int64).max)
    for x, y in zip(star.tolist(), low[star].tolist(), strict=True):
        if top(x) != top(y):
            root[top(x)] = top(y)
            chosen.append((x, y))
    tops = np.arange(len(low))
    for x in star.tolist():
        tops[x] = top(x)
    open_pairs = np.flatnonzero(tops[i] != tops[j])
    for x, y in zip(i[open_pairs].tolist(), j[open_pairs].tolist(), strict=True):
        if top(x) != top(y):
            root[top(x)] = top(y)
            chosen.append((x, y))
    pairs = np.array(chosen, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]
