"""Near-duplicate descriptions by MinHash and banded locality-sensitive hashing.

Plan
----
1. Identical descriptions are collapsed first: one representative per
   distinct text, so exact copies never enter the candidate search (every
   pair of them is a result with similarity 1).
2. An Arrow-batched pandas UDF turns each distinct text into its set of
   hashed 5-word shingles and ``BANDS`` band keys of a ``BANDS * ROWS``
   MinHash signature (numpy, vectorised per document).
3. Texts sharing a band key are candidates; candidate pairs are de-duplicated
   and their exact Jaccard similarity is computed from the shingle sets with
   ``array_intersect`` / ``array_union``.
4. Representative pairs are expanded back to job pairs.

With 20 bands of 8 rows a pair of similarity 0.8 becomes a candidate with
probability 1 - (1 - 0.8^8)^20 = 0.975, a pair of 0.5 with 0.075.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.session import ship_by_value

SHINGLE_WORDS = 5
BANDS = 20
ROWS = 8
_SEED = 20240301

SIGNATURE = T.StructType([
    T.StructField("shingles", T.ArrayType(T.LongType())),
    T.StructField("bands", T.ArrayType(T.LongType())),
])


def _coefficients(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of n hash functions x -> a*x + b (mod 2^64)."""
    rng = np.random.default_rng(_SEED)
    a = rng.integers(0, 1 << 63, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 1 << 63, size=n, dtype=np.uint64)
    return a, b


def shingle_hashes(text: str | None) -> np.ndarray | None:
    """Distinct 63-bit hashes of the lower-cased text's 5-word shingles;
    None when the text has fewer than five words."""
    if text is None:
        return None
    words = text.lower().split()
    if len(words) < SHINGLE_WORDS:
        return None
    grams = {" ".join(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}
    hashed = pd.util.hash_array(np.array(sorted(grams), dtype=object), categorize=False)
    return np.unique((hashed >> np.uint64(1)).astype(np.int64))


def band_keys(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """BANDS keys, each hashing ROWS consecutive MinHash values."""
    x = shingles.astype(np.uint64)
    mins = np.full(len(a), np.iinfo(np.uint64).max, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for start in range(0, len(x), 4096):
            block = x[start:start + 4096]
            mins = np.minimum(mins, (a[:, None] * block[None, :] + b[:, None]).min(axis=1))
    rows = mins.reshape(BANDS, ROWS)
    keys = pd.util.hash_array(np.array([r.tobytes() for r in rows], dtype=object), categorize=False)
    return (keys >> np.uint64(1)).astype(np.int64)


def _signature_udf():
    a, b = _coefficients(BANDS * ROWS)

    @F.pandas_udf(SIGNATURE)
    def signature(texts: pd.Series) -> pd.DataFrame:
        sh, bd = [], []
        for t in texts:
            s = shingle_hashes(t)
            sh.append(None if s is None else s.tolist())
            bd.append(None if s is None else band_keys(s, a, b).tolist())
        return pd.DataFrame({"shingles": sh, "bands": bd})

    return signature


def near_duplicate_descriptions(latest: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs job_a < job_b whose descriptions' 5-word shingle sets have a
    Jaccard similarity of at least ``threshold``.  ``latest`` holds one row per
    job: job_id and job_description."""
    ship_by_value(sys.modules[__name__])
    jobs = latest.filter(F.col("job_description").isNotNull()).select("job_id", "job_description")
    # Signatures are CPU-bound: spread the distinct texts over an explicit
    # number of partitions, which adaptive execution keeps instead of
    # coalescing small partitions into one task.
    spread = int(latest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = (jobs.groupBy("job_description").agg(F.min("job_id").alias("rep"))
             .repartition(spread, "rep")
             .withColumn("sig", _signature_udf()(F.col("job_description")))
             .filter(F.col("sig.shingles").isNotNull())
             .select("rep", F.col("sig.shingles").alias("shingles"), F.col("sig.bands").alias("bands"))
             .checkpoint())
    members = jobs.join(
        jobs.groupBy("job_description").agg(F.min("job_id").alias("rep")), "job_description"
    ).select("rep", "job_id")
    keyed = texts.select("rep", F.posexplode("bands").alias("band", "key"))
    cand = (keyed.alias("x").join(keyed.alias("y"), ["band", "key"])
            .filter(F.col("x.rep") < F.col("y.rep"))
            .select(F.col("x.rep").alias("ra"), F.col("y.rep").alias("rb")).distinct())
    sa = texts.select(F.col("rep").alias("ra"), F.col("shingles").alias("sa"))
    sb = texts.select(F.col("rep").alias("rb"), F.col("shingles").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    sim = F.try_divide(inter, F.size("sa") + F.size("sb") - inter)
    scored = cand.join(sa, "ra").join(sb, "rb").select("ra", "rb", sim.cast("double").alias("similarity"))
    similar = scored.filter(F.col("similarity") >= threshold)
    ma = members.select(F.col("rep").alias("ra"), F.col("job_id").alias("ja"))
    mb = members.select(F.col("rep").alias("rb"), F.col("job_id").alias("jb"))
    across = similar.join(ma, "ra").join(mb, "rb").select(
        F.least("ja", "jb").alias("job_a"), F.greatest("ja", "jb").alias("job_b"), "similarity")
    same = (ma.join(texts.select(F.col("rep").alias("ra")), "ra")
            .join(ma.select(F.col("ra"), F.col("ja").alias("jb")), "ra")
            .filter(F.col("ja") < F.col("jb"))
            .select(F.col("ja").alias("job_a"), F.col("jb").alias("job_b"), F.lit(1.0).alias("similarity")))
    return across.unionByName(same)
