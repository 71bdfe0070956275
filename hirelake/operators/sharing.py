"""Job records that can be shared without naming any member of a hiring team.

Names are masked wherever they stand in a text, and a record's own hirer is
replaced by a keyed hash: equal for equal names, and of no use to anyone who does
not have the key.  The key is kept apart from the shared records.
"""

from __future__ import annotations

import hmac
import re
import secrets
import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.openings import UNNAMED
from hirelake.operators.search import PHRASE, naming, runs
from hirelake.session import ship_by_value, staged

ship_by_value(sys.modules[__name__])

TEXTS = ["job_title", "company_name", "city", "sector", "job_description"]
MASK = "[person]"


def stored_key(spark: SparkSession, path: str) -> str:
    """The secret key kept at ``path``; the first call makes it."""
    spark.createDataFrame([(secrets.token_hex(32),)], "key string").coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.schema("key string").parquet(path).head()[0]


def fold(text: str) -> str:
    """Lower case, character by character, so that places stay the same."""
    return text.lower() if text.isascii() else "".join(low if len(low := c.lower()) == 1 else c for c in text)


def mask_names(text: str, names: list[str]) -> str:
    """``text`` with each longest stretch covered by folded ``names`` replaced by MASK.
    A name stands alone: no letter, mark or digit touches it.  Runs of white space are alike."""
    folded, found = fold(text), []
    part_of_word = lambda c: c != "" and unicodedata.category(c)[0] in "LMN"
    for name in names:
        for m in re.finditer(rf"(?=({r'\s+'.join(map(re.escape, name.split()))}))", folded):
            start, end = m.span(1)
            if not part_of_word(text[max(0, start - 1):start]) and not part_of_word(text[end:end + 1]):
                found.append((start, end))
    out, free = [], 0
    for start, end in sorted(found):
        if start > free or not out:
            out += [text[free:start], MASK]
        free = max(free, end)
    return "".join(out) + text[free:]


def _words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([runs(fold(t.as_py() or ""), "LMN") for t in texts], pa.list_(pa.string()))


def _folded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for names in batches:
        yield pa.array([" ".join(fold(n.as_py()).split()) for n in names], pa.string())


def _masked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, names in batches:
        yield pa.array([t if t is None or not n else mask_names(t, n) for t, n in zip(texts.to_pylist(), names.to_pylist(), strict=True)], pa.string())


def shareable_postings(jobs: DataFrame, hirers: DataFrame, key: str) -> DataFrame:
    """job_id, the TEXTS with every hiring-team member masked, and hirer_ref.

    ``jobs`` holds one row per job with its hiring_team_name, ``hirers`` all
    hiring_team_name values.  Placeholders and names without a letter are no names;
    hirer_ref is NULL for them.  Each text meets only the names that begin with one of
    its phrases, so the list of names may be of any length."""
    is_name = lambda c: F.coalesce(~c.isin(UNNAMED) & c.rlike(r"\p{L}"), F.lit(False))

    def refer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for names in batches:
            yield pa.array([None if n is None else hmac.new(key.encode(), n.encode(), "sha256").hexdigest() for n in names.to_pylist()], pa.string())

    name = F.col("hiring_team_name")
    words = lambda text: F.arrow_udf(_words, "array<string>")(text)
    known = hirers.filter(is_name(name)).select(name).distinct().select(F.arrow_udf(_folded, "string")(name).alias("name")).distinct()
    known = staged(known.withColumn("_w", words(F.col("name"))).select("name", F.array_join(F.slice("_w", 1, PHRASE), " ").alias("phrase")), "known-names")
    jobs = staged(jobs.select("job_id", *TEXTS, "hiring_team_name"), "jobs-to-share")
    read = staged(jobs.select("job_id", words(F.concat_ws("\n", *TEXTS)).alias("words")), "words-to-share")
    named = naming(read, "job_id", known).groupBy("job_id").agg(F.collect_set("name").alias("_names"))
    masked = [F.arrow_udf(_masked, "string")(F.col(c), F.col("_names")).alias(c) for c in TEXTS]
    return jobs.join(named.hint("merge"), "job_id", "left").select("job_id", *masked, F.arrow_udf(refer, "string")(F.when(is_name(name), name)).alias("hirer_ref"))
