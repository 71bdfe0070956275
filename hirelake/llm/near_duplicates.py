"""Near-duplicate documents by Order MinHash and banded alignment.

A document is the sequence of its runs of five words.  Repeated runs are
labelled by occurrence, so every element is unique.  A sketch hashes the
elements with its own seed, takes the few smallest and keeps them in text
order: two documents share a sketch only if the same elements stand in the same
order, which follows edit similarity rather than mere overlap.

1. Equal texts become one node (a digest of the text).
2. Nodes that share a sketch are candidates.  Each is tied to the smallest node
   of its bucket, so a bucket of m nodes gives m - 1 rows, and the connected
   components of these ties hold every candidate pair.
3. Inside a component all pairs are compared by matrix products over blocks of
   nodes, each block pair a task of its own; pairs above the threshold are
   aligned until the block is connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.hashing import mix, pieces, shingle_hashes
from hirelake.llm.staging import staged
from hirelake.operators.graph import connected_components

#: Documents compared in one task against as many others.
BLOCK = 512
#: Bits of the table that tells which texts a join can need; it has at most a 64th as many rows.
FILTER_BITS = 1 << 23


def labelled_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs with their occurrence numbers, and the rows' offsets."""
    hashes, offsets = shingle_hashes(texts, words)
    row = np.repeat(mix(np.arange(len(texts), dtype=np.uint64)), np.diff(offsets))
    in_row = hashes ^ row
    order = np.argsort(in_row, kind="stable")
    ranked = in_row[order]
    at = np.arange(len(ranked))
    first = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]][:len(ranked)], at, 0))
    times = np.empty(len(ranked), np.uint64)
    times[order] = (at - first).astype(np.uint64)
    return np.where(times > 0, mix(hashes + times), hashes), offsets


def order_sketches(elements: np.ndarray, offsets: np.ndarray, sketches: int, kept: int) -> np.ndarray:
    """(rows, sketches): each the hash of the ``kept`` smallest elements under its seed, in text order."""
    counts = np.diff(offsets)
    out = np.zeros((len(counts), sketches), np.uint64)
    row = np.repeat(np.arange(len(counts)), counts)
    # Only elements under a bound that about 24 of a row pass are sorted.
    bound = np.minimum(24.0 / np.maximum(counts, 1), 1.0) * 2.0 ** 64
    bound = np.where(bound >= 2.0 ** 64, np.uint64(2 ** 64 - 1), np.minimum(bound, 2.0 ** 63 * 1.99).astype(np.uint64))
    for k in range(sketches):
        values = mix(elements ^ np.uint64(0xA24BAED4963EE407 * (k + 1) % 2 ** 64))
        few = values <= bound[row]
        short = np.bincount(row[few], minlength=len(counts)) < np.minimum(counts, kept)
        at = np.flatnonzero(few | short[row])
        at = at[np.lexsort((values[at], row[at]))]
        rank = np.arange(len(at)) - np.searchsorted(row[at], row[at])
        at = np.sort(at[rank < kept])
        total = np.zeros(len(counts), np.uint64)
        place = np.arange(len(at)) - np.searchsorted(row[at], row[at])
        for j in range(kept):
            here = at[place == j]
            total[row[here]] = mix(total[row[here]] * np.uint64(31) + elements[here])
        out[:, k] = mix(total + np.uint64(k))
    return out


def ordered_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Elements matched in order over all elements of both, from an alignment
    within the band that ``threshold`` allows; below it the value is a lower bound."""
    if not len(a) or not len(b):
        return 0.0
    needed = int(np.ceil(threshold * (len(a) + len(b)) / (1 + threshold) - 1e-9))
    band = max(len(a), len(b)) - needed
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    if near.sum() < needed:
        return near.sum() / (len(a) + len(b) - near.sum())
    j = j[near][np.argsort(i[near])]
    if (np.diff(j) > 0).all():
        matched = len(j)
    else:
        from bisect import bisect_left

        ends: list[int] = []
        for x in j.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        matched = len(ends)
    return matched / (len(a) + len(b) - matched)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs, by matrix products over slabs of elements."""
    found, code = np.unique(np.concatenate(left + right), return_inverse=True)
    code = code.reshape(-1)
    shared = np.bincount(code, minlength=len(found)) > 1
    new = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left + right])
    keep = shared[code]
    row, column = row[keep], new[code[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        slab = np.zeros((len(left) + len(right), 4096), np.float32)
        slab[row[a:b], column[a:b] - start] = 1
        total += slab[:len(left)] @ slab[len(left):].T
    return total


def links(left: list[np.ndarray], right: list[np.ndarray] | None, threshold: float) -> list[tuple[int, int]]:
    """Aligned pairs that connect all that is similar; positions in left + right.
    Without ``right``, pairs inside ``left``."""
    inside = right is None
    other = left if inside else right
    sizes, others = np.array([len(x) for x in left], float), np.array([len(x) for x in other], float)
    common = _overlaps(left, other)
    union = sizes[:, None] + others[None, :] - common
    similar = np.divide(common, union, out=np.zeros_like(union), where=union > 0)
    i, j = np.nonzero(similar >= threshold - 1e-6)
    if inside:
        i, j = i[i < j], j[i < j]
    best = np.argsort(-similar[i, j], kind="stable")
    shift = 0 if inside else len(left)
    root = list(range(len(left) + (0 if inside else len(other))))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    found = []
    for a, b in zip(i[best].tolist(), j[best].tolist(), strict=True):
        u, v = top(a), top(b + shift)
        if u != v and ordered_similarity(left[a], other[b], threshold) >= threshold:
            root[u] = v
            found.append((a, b + shift))
    return found


def _perhaps_in(rows: DataFrame, digest: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``_perhaps``: false only if the digest is surely not among
    ``wanted`` (column digest), as a null one never is.  Texts that are not wanted then need no shuffle.
    The table of bits has a fixed size, so it can be broadcast."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), (place(c) % 64).cast("int"))
    table = wanted.groupBy(F.floor(place("digest") / 64).alias("_slot")).agg(F.bit_or(bit("digest")).alias("_bits"))
    found = rows.join(F.broadcast(table), F.floor(place(digest) / 64) == F.col("_slot"), "left")
    return found.withColumn("_perhaps", F.col(digest).isNotNull() & F.coalesce(F.col("_bits").bitwiseAND(bit(digest)) != 0, F.lit(False))).drop("_slot", "_bits")


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8, words: int = 5, sketches: int = 16, kept: int = 4) -> DataFrame:
    """One row per input row: doc_id, digest (of the text) and class_id, the
    smallest doc_id among the documents linked to it, itself included.

    Documents are linked if their texts are equal, or if at least ``threshold``
    of their runs of ``words`` words, matched in order, are common.  A pair at
    the threshold 0.8 shares a sketch with a probability of 0.9998.  Shorter
    texts are one run.  Empty texts equal each other; a null text is a class of
    its own, a null doc_id counts as larger than any other.
    """
    spark = documents.sparkSession
    known = staged(documents.select("doc_id", F.unhex(F.md5("text")).alias("digest")), "digests")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                elements, offsets = labelled_shingles(rows["text"], words)
                full = np.flatnonzero(np.diff(offsets))
                keys = order_sketches(elements, offsets, sketches, kept)[full].view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * sketches, pa.int32()), pa.array(keys.reshape(-1)))
                yield pa.RecordBatch.from_arrays([rows["digest"].take(pa.array(full)), lists], ["node", "keys"])

    texts = documents.filter("text is not null").select(F.unhex(F.md5("text")).alias("digest"), "text")
    sketched = staged(texts.mapInArrow(sketch, "node binary, keys array<long>"), "sketches").select("node", F.explode("keys").alias("key"))
    lowest = sketched.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low != high").drop("high")
    ties = sketched.join(lowest, "key").filter("node != low").select(F.col("node").alias("u"), F.col("low").alias("v")).distinct()
    groups = staged(connected_components(ties), "candidates")
    linked = _aligned_links(texts, groups, threshold, words)
    classes = connected_components(linked).withColumnRenamed("node", "digest")
    members = known.join(classes, "digest", "left").withColumn("_class", F.coalesce("component", "digest"))
    smallest = members.filter("_class is not null").groupBy("_class").agg(F.min("doc_id").alias("class_id"))
    return (members.join(smallest, "_class", "left")
            .select("doc_id", "digest", F.coalesce("class_id", "doc_id").alias("class_id")))


def _aligned_links(texts: DataFrame, groups: DataFrame, threshold: float, words: int) -> DataFrame:
    """Links (u, v) between nodes of one candidate group that alignment confirms."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    # Small groups share tasks; a large group is cut into blocks, and every pair of blocks is a task.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (groups.join(sizes, "component")
              .withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    total = max(1, groups.count() // BLOCK)
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(
        F.least(x, F.col("block")).alias("a"), F.greatest(x, F.col("block")).alias("b")))
    dealt = (placed.withColumn("cell", F.explode(cells))
             .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(total)))
                         .otherwise(F.xxhash64("component", "cell"))))
    nodes = groups.select(F.col("node").alias("digest"))
    likely = _perhaps_in(texts, "digest", nodes).filter("_perhaps").drop("_perhaps")
    once = likely.join(nodes, "digest", "left_semi").groupBy("digest").agg(F.first("text").alias("text"))
    rows = dealt.join(once, F.col("node") == F.col("digest")).select("task", "component", "cell.a", "cell.b", "block", "node", "text")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("component", "ascending"), ("a", "ascending"), ("b", "ascending"), ("block", "ascending"), ("node", "ascending")])
        table = table.combine_chunks()
        elements = []
        for part in pieces(table["text"]):
            column = table["text"].slice(part.start, part.stop - part.start).combine_chunks()
            column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
            hashed, offsets = labelled_shingles(column, words)
            elements += np.split(hashed, offsets[1:-1])
        nodes, block = table["node"].to_pylist(), table["block"].to_pylist()
        keys = list(zip(table["component"].to_pylist(), table["a"].to_pylist(), table["b"].to_pylist(), strict=True))
        starts = [k for k in range(len(keys)) if not k or keys[k] != keys[k - 1]]
        u, v = [], []
        for start, end in zip(starts, starts[1:] + [len(keys)], strict=True):
            _, a, b = keys[start]
            middle = end if a == b else next((k for k in range(start, end) if block[k] == b), end)
            if a != b and middle in (start, end):
                continue
            for x, y in links(elements[start:middle], None if a == b else elements[middle:end], threshold):
                u.append(nodes[start + x])
                v.append(nodes[start + y])
        return pa.table({"u": pa.array(u, pa.binary()), "v": pa.array(v, pa.binary())})

    return rows.groupBy("task").applyInArrow(compare, "u binary, v binary")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` of which no near duplicate with a smaller doc_id
    exists, in the same columns; of rows with equal doc_id and text one stays.
    Rows with null texts stay."""
    classes = staged(near_duplicate_classes(documents.select("doc_id", "text"), **options).filter("digest is not null"), "classes")
    gone = classes.filter("not (doc_id <=> class_id)").select(F.col("doc_id").alias("_doc"), F.col("digest").alias("_digest")).distinct()
    repeated = classes.groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = documents.select("doc_id", F.unhex(F.md5("text")).alias("_key"), F.struct(*documents.columns).alias("_row"))
    marked = _perhaps_in(rows, "_key", gone.select(F.col("_digest").alias("digest")).union(repeated.select("digest")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_key") == F.col("_digest"))
    left = marked.filter("_perhaps").join(gone, same, "left_anti").dropDuplicates(["doc_id", "_key"])
    return marked.filter("not _perhaps").select("_row.*").unionByName(left.select("_row.*"))
