"""Removing every long byte string that occurs more than once in the corpus.

Each window of ``WINDOW`` bytes is represented by one suffix that starts inside
it: the one whose first bytes hash lowest.  Equal windows choose the same
suffix, so it is enough to index these (about one suffix in eighty).

* ``SuffixIndex`` is a logarithmic family of suffix arrays.  A new batch is
  sorted, merge-scanned against the array of every level for equal suffix
  starts, and put in; arrays of equal size are merged into the next level.
* Windows represented by a suffix with a repeated start are candidates.  Most
  lie inside long repeats: neighbouring windows with the same suffix are settled
  together if their joint bytes occur twice.  The rest, at the edges of repeats,
  are compared one by one, grouped by suffix start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.hashing import SpanHash, pieces, text_bytes
from hirelake.llm.staging import staged

WINDOW = 200
#: Bytes at the start of a suffix that must agree before windows are compared.
START = 32
#: Pieces compared in one task; a suffix start with more is compared by shuffled window hashes.
TASK_PIECES = 20_000


def window_groups(texts: pa.Array, window: int = WINDOW, start: int = START) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with the same suffix: row, first window
    (byte offset in the row), number of windows, the order key of the suffix
    (three bytes of text, then a hash of its start) and the hash of the joint bytes."""
    content, offsets = text_bytes(texts)
    n, span = len(content) - window + 1, window - start + 1
    if n < 1:
        return {k: np.zeros(0, np.int64) for k in ("row", "first", "n", "key", "joint")}
    hashed = SpanHash(content)
    bits = np.uint64(max(1, int(len(content)).bit_length()))
    low = (hashed.windows(8) >> bits << bits) | np.arange(len(content) - 7, dtype=np.uint64)
    width = 1
    while width * 2 <= span:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    if width < span:
        low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
    at = (low[:n] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    i = np.flatnonzero(row[:n] == row[window - 1:])
    at = at[i]
    begins = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (i[1:] != i[:-1] + 1)][:len(i)])
    count = np.diff(np.r_[begins, len(i)])
    first, suffix = i[begins], at[begins]
    head = content[suffix].astype(np.int64) << 16 | content[suffix + 1].astype(np.int64) << 8 | content[suffix + 2]
    key = head << 39 | (hashed(suffix, suffix + start) >> np.uint64(25)).astype(np.int64)
    return {"row": row[first], "first": first - offsets[row[first]], "n": count, "key": key,
            "joint": hashed(first, first + count - 1 + window).view(np.int64)}


class SuffixIndex:
    """Suffix keys, partitioned by hash and sorted, in levels; level k holds 2**k batches."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: dict[int, DataFrame] = {}

    def add(self, keys: DataFrame) -> DataFrame:
        """Indexes a batch (column key) and returns the keys that the batch
        repeats, in itself or from earlier batches."""
        while both := [k for k in self.levels if k + 1000 in self.levels]:
            k = both[0]
            merged = staged(self.levels.pop(k).union(self.levels.pop(k + 1000)).distinct().sortWithinPartitions("key"), "suffix-level")
            self.levels[k + 1 if k + 1 not in self.levels else k + 1001] = merged
        batch = staged(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).sortWithinPartitions("key"), "suffix-batch")
        found = batch.filter("n > 1").select("key")
        if self.levels:
            earlier = reduce(DataFrame.union, self.levels.values())
            found = found.union(batch.select("key").join(earlier, "key", "left_semi"))
        self.levels[0 if 0 not in self.levels else 1000] = batch.select("key")
        return found


def _pieces_windows(table: pa.Table | pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of every piece: its hash, the piece, its place in the piece."""
    column = table["piece"]
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    content = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    count = np.diff(offsets) - window + 1
    piece = np.repeat(np.arange(len(column)), count)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    begin = offsets[piece] + place
    return SpanHash(content)(begin, begin + window), piece, place


def _runs(piece: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, first and last place of the runs of neighbouring windows."""
    begins = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (place[1:] != place[:-1] + 1)][:len(piece)])
    return piece[begins], place[begins], place[np.r_[begins[1:], len(piece)][:len(begins)] - 1]


def cut(content: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of ``content`` without the spans, and how many runs they form."""
    kept, at, runs = [], 0, 0
    end = -1
    for a, b in sorted(spans):
        if a > end:
            kept.append(content[at:a])
            runs += 1
        end = at = max(end, b)
    kept.append(content[at:])
    return b"".join(kept), runs


def remove_repeats(documents: DataFrame, window: int = WINDOW, batches: int = 4) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans and the bytes
    ``kept`` when every byte covered by a repeated string of ``window`` bytes goes.

    Strings never cross documents and are judged on the input; overlapping
    occurrences in one document count.  Null texts are empty.  Rows with equal
    doc_id and text repeat each other and get the same result.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))

    def groups(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for part in pieces(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                found = window_groups(rows["text"], window)
                row = pa.array(found.pop("row"))
                found = {"place": found["first"] << 16 | found["n"], "key": found["key"], "joint": found["joint"]}
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(row), rows["version"].take(row), *(pa.array(x) for x in found.values())],
                    ["doc_id", "version", *found])

    long_texts = texts.filter(F.octet_length("text") >= window)
    entries = staged(long_texts.mapInArrow(groups, "doc_id long, version long, place long, key long, joint long")
                     .withColumn("batch", F.pmod(F.xxhash64("version"), F.lit(batches)).cast("byte")), "suffixes")
    index = SuffixIndex(spark)
    repeated = None
    for k in range(batches):
        found = index.add(entries.filter(F.col("batch") == k).select("key"))
        repeated = found if repeated is None else repeated.union(found)
    candidates = staged(entries.drop("batch").join(repeated.distinct(), "key"), "candidates")
    joint = candidates.groupBy("key", "joint").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "version", "place")).alias("at"))
    joint = staged(joint, "joint")
    first, n = (lambda place: F.shiftright(place, 16).cast("int")), (lambda place: place.bitwiseAND(65535).cast("int"))
    settled = (candidates.join(joint.filter("copies > 1").select("key", "joint"), ["key", "joint"])
               .select("doc_id", "version", F.struct(first(F.col("place")).alias("a"), (first(F.col("place")) + n(F.col("place")) - 1 + window).alias("b")).alias("span")))
    open_keys = joint.groupBy("key").agg(F.count(F.lit(1)).alias("pieces"), F.min("copies").alias("least")).filter("pieces > 1 and least = 1")
    wanted = (joint.join(open_keys, "key")
              .select("at.doc_id", "at.version", F.struct("key", "pieces", first(F.col("at.place")).alias("first"), n(F.col("at.place")).alias("n")).alias("piece")))
    known = (settled.withColumn("piece", F.lit(None).cast(wanted.schema["piece"].dataType))
             .unionByName(wanted.withColumn("span", F.lit(None).cast(settled.schema["span"].dataType)))
             .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
             .agg(F.collect_list("span").alias("spans"), F.collect_list("piece").alias("pieces")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))
    return _finished(staged(texts.join(known, same, "left").drop("_doc", "_version"), "texts"), window)


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _finished(documents: DataFrame, window: int) -> DataFrame:
    """Compares the open pieces of the documents and takes all repeated spans out."""
    opened = documents.filter(F.size("pieces") > 0)
    plain = documents.filter(F.coalesce(F.size("pieces"), F.lit(0)) <= 0)

    def take(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for k in range(0, len(batch), 200):
                rows = []
                for row in batch.slice(k, 200).to_pylist():
                    content = row["text"].encode()
                    rows += [{"doc_id": row["doc_id"], "version": row["version"], "key": p["key"], "pieces": p["pieces"], "first": p["first"],
                              "piece": content[p["first"]:p["first"] + p["n"] - 1 + window]} for p in row["pieces"]]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("key", pa.int64()),
                                                                  ("pieces", pa.int64()), ("first", pa.int32()), ("piece", pa.binary())]))

    once = opened.dropDuplicates(["doc_id", "version"]).select("doc_id", "version", "text", "pieces")
    cutouts = staged(once.mapInArrow(take, "doc_id long, version long, key long, pieces long, first int, piece binary"), "pieces")
    tasks = max(1, cutouts.count() // TASK_PIECES)

    def compare(table: pa.Table) -> pa.Table:
        hashes, piece, place = _pieces_windows(table, window)
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        again = counts[inverse.reshape(-1)] > 1
        row, a, b = _runs(piece[again], place[again])
        first = table["first"].to_numpy()[row]
        taken = pa.array(row)
        return pa.table({"doc_id": table["doc_id"].take(taken), "version": table["version"].take(taken),
                         "a": pa.array((first + a).astype(np.int32)), "b": pa.array((first + b + window).astype(np.int32))})

    def spread(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                hashes, piece, place = _pieces_windows(part, window)
                taken = pa.array(piece)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(taken), part["version"].take(taken), pa.array(hashes.view(np.int64)),
                     pa.array((part["first"].to_numpy()[piece] + place).astype(np.int32))], ["doc_id", "version", "hash", "a"])

    few = (cutouts.filter(F.col("pieces") <= TASK_PIECES).groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks)))
           .applyInArrow(compare, "doc_id long, version long, a int, b int"))
    windows = cutouts.filter(F.col("pieces") > TASK_PIECES).mapInArrow(spread, "doc_id long, version long, hash long, a int")
    again = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    many = windows.join(again, "hash").select("doc_id", "version", "a", (F.col("a") + window).alias("b"))
    edges = (few.unionByName(many).groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
             .agg(F.collect_set(F.struct("a", "b")).alias("edges")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))
    columns = ["doc_id", "text", "spans", "edges"]
    rest = opened.join(edges, same, "left").select(*columns)
    whole = plain.withColumn("edges", F.lit(None).cast(rest.schema["edges"].dataType)).select(*columns)

    def remove(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for k in range(0, len(batch), 500):
                rows = []
                for row in batch.slice(k, 500).to_pylist():
                    content = row["text"].encode()
                    kept, runs = cut(content, [(s["a"], s["b"]) for s in (row["spans"] or []) + (row["edges"] or [])])
                    rows.append({"doc_id": row["doc_id"], "n_bytes": len(content), "n_removed": len(content) - len(kept), "n_spans": runs, "kept": kept})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                                                  ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return whole.unionByName(rest).mapInArrow(remove, RESULT)


def digests(removed: DataFrame) -> DataFrame:
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
