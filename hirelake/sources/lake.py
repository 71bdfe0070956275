"""The lake's raw and processed zones: line-delimited JSON partitioned by
category and capture date (plus batch in the raw zone), written with dynamic
partition overwrite so a run replaces exactly the partitions it touches."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import text as X
from hirelake.operators import cleaning
from hirelake.schemas import CLEAN_FIELDS, PROCESSED_ZONE, RAW_ZONE
from hirelake.session import staged
from hirelake.sources.warehouse_store import path_exists

RAW_PARTITIONS = ["job_category", "ingest_date", "batch_id"]
PROCESSED_PARTITIONS = ["job_category", "ingest_date"]

#: Times keep their microseconds, texts of any length are read, and a line that
#: is not a record stops the job instead of turning into NULLs.
ZONE_WRITE = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
ZONE_READ = {**ZONE_WRITE, "maxStringLen": "2000000000", "mode": "FAILFAST"}


def _dynamic_overwrite(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").options(**ZONE_WRITE).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).json(path))


def raw_zone_rows(records: DataFrame) -> DataFrame:
    """Distinct raw records in the raw zone's column layout."""
    rows = cleaning.distinct_records(records).withColumn("ingest_date", X.utc_date("batch_ts"))
    return rows.select([f.name for f in RAW_ZONE.fields])


def write_raw_zone(records: DataFrame, path: str) -> None:
    """Land raw records.  A batch that lands again replaces its own partition;
    other batches' partitions are untouched.  The payload strings are stored
    unchanged (NULL stays NULL)."""
    spark = records.sparkSession
    # A batch costs a folder and a file, however few its bytes.  With a fixed number of
    # ranges Spark does not join small ones into a few long tasks, and a task makes the
    # folders of a category and day only once.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = raw_zone_rows(records).repartitionByRange(tasks, *RAW_PARTITIONS)
    if path_exists(spark, path) or not _write_new(rows, path, RAW_PARTITIONS):
        _dynamic_overwrite(rows, path, RAW_PARTITIONS)


def _write_new(rows: DataFrame, path: str, partitions: list[str]) -> bool:
    """Write a zone that does not exist yet beside ``path`` and rename it as a whole, where
    an overwrite moves one partition after another.  False, and nothing written, if it cannot
    be renamed, as when another run has made the zone meanwhile."""
    spark = rows.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    beside = f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"
    rows.write.options(**ZONE_WRITE).partitionBy(*partitions).json(beside)
    source, target = jvm.org.apache.hadoop.fs.Path(beside), jvm.org.apache.hadoop.fs.Path(path)
    fs = source.getFileSystem(conf)
    # Unlike FileSystem.rename, this one never moves a folder into an existing one.
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(source, target, no_options)
    except Py4JJavaError:
        fs.delete(source, True)
        return False
    return True


def write_page_zone(records: DataFrame, path: str) -> None:
    """Land raw records of which each page is a batch of its own.

    A folder for every batch would hold a single row, so the pages of a category and
    capture date share one.  As in the raw zone, a page that lands again replaces its
    own record, and all others stay: a category-day that gets pages is written anew
    with those that it held before."""
    rows = raw_zone_rows(records)
    if path_exists(rows.sparkSession, path):
        landed = staged(rows, "landed-pages")
        kept = _matching(read_raw_zone(rows.sparkSession, path), landed, PROCESSED_PARTITIONS, "left_semi")
        rows = staged(landed.unionByName(_matching(kept, landed, RAW_PARTITIONS, "left_anti")), "page-days")
    # Ranges split a large category-day over several tasks.
    _dynamic_overwrite(rows.repartitionByRange(*PROCESSED_PARTITIONS, "batch_id"), path, PROCESSED_PARTITIONS)


def _matching(rows: DataFrame, others: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Rows with (left_semi) or without (left_anti) an equal in ``others``; NULLs are equal."""
    keys = others.select([F.col(c).alias(f"_{c}") for c in columns]).distinct()
    return rows.join(keys, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], how)


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    """The raw zone with its declared schema (no inference); partition
    columns come from the folder names."""
    return spark.read.schema(RAW_ZONE).options(**ZONE_READ).json(path).select([f.name for f in RAW_ZONE.fields])


def processed_rows(raw: DataFrame) -> DataFrame:
    """Clean postings of the distinct records with category and capture date."""
    clean = cleaning.distinct_records(cleaning.clean_postings(raw, ["job_category", "batch_ts", "batch_id", "record_pos"]))
    return clean.select("job_category", X.utc_date("batch_ts").alias("ingest_date"), "batch_id", "record_pos",
                        *CLEAN_FIELDS)


def write_processed_zone(raw: DataFrame, path: str) -> None:
    """Clean and write; every (category, date) partition present in the input
    is replaced with exactly the input's rows, others stay as they were."""
    # Ranges split a large category-day over several tasks.
    rows = processed_rows(raw).repartitionByRange(*PROCESSED_PARTITIONS, "batch_id", "record_pos")
    _dynamic_overwrite(rows, path, PROCESSED_PARTITIONS)


def read_processed_zone(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROCESSED_ZONE).options(**ZONE_READ).json(path).select([f.name for f in PROCESSED_ZONE.fields])
