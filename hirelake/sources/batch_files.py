"""Legacy batch files: one JSON array of raw records per file, encoded as a
JSON string one to three times.

Decoding is native: each layer is a strict ``from_json`` of the text as a
string value, and the final array is split into elements with
``posexplode``.  A file is one row, so very large files cost one task each;
nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions import json as J
from hirelake.schemas import PAYLOAD_COLUMNS
from hirelake.session import ensure_checkpoint_dir

PATH_RE = r"raw/jobs/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*_([0-9]{8})T([0-9]{2})([0-9]{2})([0-9]{2})\.json$"
ELEMENT = T.StructType([T.StructField(c, T.StringType()) for c in PAYLOAD_COLUMNS])
MAX_LAYERS = 3


def read_batch_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as one (file_path, body) row; the path is
    relative to the lake root (``raw/jobs/…``)."""
    files = (spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
             .select(F.col("_metadata.file_path").alias("_uri"), F.col("value").alias("body")))
    # Spark reports paths as URIs, where a plus sign stands for itself.
    path = F.coalesce(F.try_url_decode(F.replace("_uri", F.lit("+"), F.lit("%2B"))), "_uri")
    return files.withColumn("_abs", path).select(F.regexp_extract("_abs", r"(raw/jobs/.*)$", 1).alias("file_path"), "body")


def _peel(files: DataFrame) -> DataFrame:
    """Decode string layers one step at a time.  Each step is its own
    projection, so every layer's text is parsed once."""
    df = files.select("file_path", F.col("body").alias("_text"),
                      F.lit(None).cast("string").alias("_arr"),
                      F.lit(None).cast("int").alias("layers"),
                      F.lit(None).cast("string").alias("reason"))
    for n in range(1, MAX_LAYERS + 1):
        df = df.withColumns({"_tok": J.first_token("_text"),
                             "_ok": F.coalesce(J.is_valid_json("_text"), F.lit(False))})
        open_ = F.col("_text").isNotNull()
        is_arr = open_ & F.col("_ok") & (F.col("_tok") == "[")
        is_str = open_ & F.col("_ok") & (F.col("_tok") == '"')
        bad = open_ & ~F.col("_ok")
        other = open_ & F.col("_ok") & ~is_arr & ~is_str
        too_deep = is_str & F.lit(n == MAX_LAYERS)
        df = df.select(
            "file_path",
            F.when(is_str & ~too_deep, J.unwrap_string("_text")).alias("_text"),
            F.when(is_arr, F.col("_text")).otherwise(F.col("_arr")).alias("_arr"),
            F.when(is_arr, F.lit(n)).otherwise(F.col("layers")).alias("layers"),
            F.when(bad, F.lit("malformed_json")).when(other | too_deep, F.lit("not_array"))
            .otherwise(F.col("reason")).alias("reason"))
    return df.drop("_text")


def decode_batch_files(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records, rejects, outcomes) of (file_path, body) rows.

    records: file_path, record_pos, job_category, capture_ts and the five
    payload strings, one row per array element.  rejects: file_path and
    reason for bodies that are not valid JSON at some layer or do not end in
    an array.  outcomes: file_path, layers and element count for every file.
    """
    items = F.from_json(F.col("_arr"), T.ArrayType(T.StringType()), J.STRICT)
    decoded = _peel(files).withColumn("_items", F.when(F.col("reason").isNull(), items))
    decoded = decoded.withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_items").isNull(), F.lit("malformed_json"))
        .otherwise(F.col("reason"))).drop("_arr")
    # records, rejects and outcomes all read the decoded files; parse them once
    ensure_checkpoint_dir(files.sparkSession)
    decoded = decoded.checkpoint()
    outcomes = decoded.select(
        "file_path", F.when(F.col("reason").isNull(), F.col("layers")).alias("layers"),
        F.coalesce(F.size("_items"), F.lit(0)).alias("elements"), "reason")
    rejects = outcomes.filter(F.col("reason").isNotNull()).select("file_path", "reason")
    m = [F.regexp_extract("file_path", PATH_RE, i) for i in range(1, 9)]
    capture_ts = F.try_make_timestamp(m[4].substr(1, 4).cast("int"), m[4].substr(5, 2).cast("int"),
                                  m[4].substr(7, 2).cast("int"), m[5].cast("int"), m[6].cast("int"),
                                  m[7].cast("decimal(16,6)"), F.lit("UTC"))
    good = decoded.filter(F.col("reason").isNull())
    exploded = good.select("file_path", F.posexplode("_items").alias("record_pos", "_e"))
    element = F.from_json(F.col("_e"), ELEMENT, J.STRICT)
    records = exploded.select(
        "file_path", F.col("record_pos").cast("int"),
        F.nullif(m[0], F.lit("")).alias("job_category"),
        F.when(m[0] != "", capture_ts).alias("capture_ts"),
        *[element[c].alias(c) for c in PAYLOAD_COLUMNS])
    return records, rejects, outcomes


def as_raw_records(records: DataFrame) -> DataFrame:
    """Decoded records in the raw-record layout, each file one batch whose
    capture and landing time are the file's capture time."""
    return records.select(
        F.xxhash64("file_path").alias("batch_id"), "record_pos", "job_category",
        F.col("capture_ts").alias("batch_ts"), F.col("capture_ts").alias("landed_at"),
        F.col("file_path").alias("source_file"), *PAYLOAD_COLUMNS)
