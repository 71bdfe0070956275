"""Byte-level BPE encoding and decoding with a published rank file.

Each match of the split pattern is merged on its own.  Pairs wait in one bucket
per merge rank; a two-level bitmap over the ranks finds the lowest non-empty
bucket with two find-first-set steps, so a merge costs the same in a pre-token
of ten bytes and of a million.  Buckets hold positions of a linked list;
entries whose pair has changed meanwhile are skipped.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens in each of the two generations that a Python worker remembers (about 40 MB each), and the longest one worth remembering.
CACHED_PIECES = 250_000
CACHED_LENGTH = 48


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of ``base64 rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: always the lowest rank first, leftmost on ties."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    pair = [rank_of(piece[i:i + 2]) for i in range(n - 1)]
    pair.append(None)
    buckets: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    summary = 0
    for i, rank in enumerate(pair):
        if rank is not None:
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
                leaves[rank >> 8] = leaves.get(rank >> 8, 0) | 1 << (rank & 255)
                summary |= 1 << (rank >> 8)
    while summary:
        high = (summary & -summary).bit_length() - 1
        leaf = leaves[high]
        rank = high << 8 | (leaf & -leaf).bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            del buckets[rank]
            leaves[high] = leaf = leaf & (leaf - 1)
            if not leaf:
                summary &= summary - 1
        if pair[i] != rank:
            continue
        gone = after[i]
        after[i] = end = after[gone]
        pair[gone] = pair[i] = None
        changed = ((i, i, after[end]),) if end < n else ()
        if end < n:
            before[end] = i
        if i:
            changed += ((before[i], before[i], end),)
        for at, start, stop in changed:
            pair[at] = new = rank_of(piece[start:stop])
            if new is not None:
                if new in buckets:
                    heappush(buckets[new], at)
                else:
                    buckets[new] = [at]
                    leaves[new >> 8] = leaves.get(new >> 8, 0) | 1 << (new & 255)
                    summary |= 1 << (new >> 8)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class KnownPieces(dict[str, bytes]):
    """Pre-tokens to their token ids, as the bytes of 32-bit integers.

    New ones are merged when asked for.  A full generation becomes the older one,
    from which pre-tokens still in use come back, so frequent words stay known."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = np.array(merge_piece(piece.encode(), self.ranks), np.int32).tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class Codec:
    """Encodes texts to token ids and back.

    The tasks get the content of the rank file; a Python worker makes the codec from
    it once and keeps it, with the pre-tokens it knows, from task to task."""

    def __init__(self, content: bytes):
        self.ranks = read_ranks(content)
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary())
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.known = KnownPieces(self.ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text; a null text has none."""
        ids = [b"".join(map(self.known.__getitem__, self.pieces(text.as_py() or ""))) for text in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The bytes of every list of ids; the tokens' bytes lie one after the other, so only the bounds are new."""
        joined = self.tokens.take(lists.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
        bounds = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:][ends] if len(joined) else np.zeros(len(lists) + 1, np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds.tobytes()), joined.buffers()[2]]).cast(pa.binary())


def _file_content(spark: SparkSession, path: str) -> bytes:
    """A rank file (about a megabyte) from any file system that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


def _kept(shared: dict) -> Codec:
    """The worker's codec, which lies beside the broadcast content."""
    return shared.get("codec") or shared.setdefault("codec", Codec(shared["content"]))


def encoder(spark: SparkSession, ranks_path: str):
    """Column function: text to ``array<int>`` of token ids; null gives no tokens."""
    codec = spark.sparkContext.broadcast({"content": _file_content(spark, ranks_path)})

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kept = _kept(codec.value)
        for texts in batches:
            yield kept.encode(texts)

    return encode


def decoder(spark: SparkSession, ranks_path: str):
    """Column function: token ids to the bytes they stand for; null gives no bytes."""
    codec = spark.sparkContext.broadcast({"content": _file_content(spark, ranks_path)})

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kept = _kept(codec.value)
        for lists in batches:
            yield kept.decode(lists)

    return decode


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by one space."""
    return F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256)


def round_trip(documents: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256: every text encoded, and the ids decoded again."""
    spark = documents.sparkSession
    encode, decode = encoder(spark, ranks_path), decoder(spark, ranks_path)
    ids = documents.select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest(F.col("ids")).alias("ids_sha256"),
                      F.sha2(decode("ids"), 256).alias("decoded_sha256"))
