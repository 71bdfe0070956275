"""Reading the input tables of a data folder (``{folder}/{table}.parquet``)
with declared schemas, and the derived frames many jobs share."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hirelake.operators import cleaning
from hirelake.operators.warehouse import Warehouse, build_warehouse
from hirelake.schemas import RAW_RECORD
from hirelake.session import staged

JOB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()), T.StructField("captured_at", T.TimestampType()),
    T.StructField("job_category", T.StringType()), T.StructField("card_index", T.IntegerType()),
])
BATCH_FILES = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("body", T.StringType())])
DASHBOARD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("date_range", T.StringType()), T.StructField("company", T.StringType()),
    T.StructField("job_type", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("min_applicants", T.IntegerType()), T.StructField("max_applicants", T.IntegerType()),
])
SEARCH_CATEGORIES = T.StructType([
    T.StructField("job_category", T.StringType()), T.StructField("keywords", T.StringType()),
    T.StructField("search_location", T.StringType()), T.StructField("active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])
SCHEMAS = {
    "raw_postings": RAW_RECORD, "job_pages": JOB_PAGES, "batch_files": BATCH_FILES,
    "dashboard_requests": DASHBOARD_REQUESTS, "search_categories": SEARCH_CATEGORIES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """A file of over a megabyte that Spark reads in fewer tasks than there are cores,
    dealt to all cores: reading its JSON takes longer than moving it.  A large
    table has enough tasks, and is parsed where it is read."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(cores) if 1 << 20 < size < cores << 27 and df.rdd.getNumPartitions() < cores else df


def raw_postings(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "raw_postings"))


def distinct_raw(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.distinct_records(raw_postings(spark, folder))


def clean_lineage(spark: SparkSession, folder: str, legacy_skills: bool = False) -> DataFrame:
    return cleaning.clean_with_lineage(raw_postings(spark, folder), legacy_skills)


def warehouse(spark: SparkSession, folder: str, legacy: bool = False, materialize: bool = False) -> Warehouse:
    """The warehouse a full load of the folder's raw postings produces.

    Records that landed twice make no difference to any row of it, so they are not
    removed first; only ``copies``, the number of records of a fact, is left out.
    With ``materialize`` the clean postings are written once into
    ``spark.checkpoint.dir``, so a job that reads many warehouse tables parses
    the raw records only once, and each table reads the columns it needs."""
    clean = cleaning.clean_with_lineage(raw_postings(spark, folder), legacy, copies=True)
    if materialize:
        clean = staged(clean, "clean-postings")
    w = build_warehouse(clean, legacy=legacy)
    return replace(w, job_listings=w.job_listings.drop("copies"))
