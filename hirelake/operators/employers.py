"""One lasting identity per employer across the spellings of its name.

Spellings are compared in a canonical form without case, accents and
punctuation.  An employer's id is a hash of that form, so it does not depend on
which batch names the employer first.  A register keeps the ids given: one that
is taken already goes to nobody else, and no id ever changes.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import ship_by_value, staged
from hirelake.sources.warehouse_store import path_exists

ship_by_value(sys.modules[__name__])

REGISTER = "employer_key string, employer_id long"


def canonical_name(name: str) -> str:
    """Upper case, without accents, one space for each run of other characters
    than letters, marks and digits.  A name of which nothing remains keeps its
    text behind '=', which no canonical name contains."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn").upper()
    words = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in plain).split(" ")
    return " ".join(w for w in words if w) or f"={name}"


def _canonical(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for names in batches:
        yield pa.array([canonical_name(n) for n in names.to_pylist()], pa.string())


def register_employers(spark: SparkSession, keys: DataFrame, register: str, bits: int = 64) -> DataFrame:
    """The register at ``register`` after adding the ``employer_key`` values it lacks.

    Ids are hashes of ``bits`` bits.  Where a new key meets an id that is taken, or
    two new keys meet in one, all but the smallest new key try the next hash."""
    known = spark.read.schema(REGISTER).parquet(register) if path_exists(spark, register) else spark.createDataFrame([], REGISTER)
    left = staged(keys.select("employer_key").distinct().join(known, "employer_key", "left_anti"), "new-employers")
    attempt = 0
    while not left.isEmpty():
        tried = left.withColumn("employer_id", F.shiftrightunsigned(F.xxhash64(F.lit(attempt), "employer_key"), 64 - bits) if bits < 64
                                else F.xxhash64(F.lit(attempt), "employer_key"))
        won = staged(tried.groupBy("employer_id").agg(F.min("employer_key").alias("employer_key")).join(known, "employer_id", "left_anti")
                     .select("employer_key", "employer_id"), "employer-ids")
        won.write.mode("append").parquet(register)
        known = spark.read.schema(REGISTER).parquet(register)
        left = staged(left.join(won, "employer_key", "left_anti"), "new-employers")
        attempt += 1
    return known


def resolve_employers(records: DataFrame, register: str) -> DataFrame:
    """company_name (as written), employer_id, employer_name (the employer's most
    frequent spelling, ties to the first in code-point order) and records, for the
    distinct clean records given.  Null and empty names are left out."""
    names = records.filter(F.col("company_name") != "").groupBy("company_name").agg(F.count(F.lit(1)).alias("records"))
    named = staged(names.withColumn("employer_key", F.arrow_udf(_canonical, "string")("company_name")), "employer-names")
    ids = register_employers(records.sparkSession, named, register)
    best = named.groupBy("employer_key").agg(F.min_by("company_name", F.struct(-F.col("records"), F.col("company_name"))).alias("employer_name"))
    return named.join(best.join(ids, "employer_key"), "employer_key").select("company_name", "employer_id", "employer_name", "records")
