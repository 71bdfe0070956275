"""The nine warehouse tables as Parquet folders under one root, and the star
view the reports read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.warehouse import Warehouse
from hirelake.schemas import FACT_TABLE, WAREHOUSE, WAREHOUSE_TABLES


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stored table with its declared schema; an empty frame when the table
    has not been written yet."""
    path = table_path(root, table)
    schema = WAREHOUSE[table]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select([f.name for f in schema.fields])


def check_layout(spark: SparkSession, root: str) -> None:
    """Raises if the warehouse at ``root`` was written with keys of another type.  Its keys
    cannot be converted, as facts do not store all that theirs are made of."""
    for table in WAREHOUSE_TABLES:
        path, key = table_path(root, table), WAREHOUSE[table].fields[0]
        if path_exists(spark, path) and spark.read.parquet(path).schema[key.name].dataType != key.dataType:
            raise ValueError(f"{path} has keys of an older layout: load the raw records into a new folder")


def append_table(df: DataFrame, root: str, table: str) -> None:
    """Append rows; the fact is partitioned by capture date for pruning."""
    rows = df.select([f.name for f in WAREHOUSE[table].fields])
    if table == FACT_TABLE:
        # Range-partition on (date, key): each task writes a few contiguous
        # dates, and a date too large for one task is split by key.
        rows = rows.repartitionByRange("capture_date", "job_listing_id")
        writer = rows.write.mode("append").partitionBy("capture_date")
    else:
        writer = rows.write.mode("append")
    writer.parquet(table_path(root, table))


def read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in WAREHOUSE_TABLES}


def star_view(tables: dict[str, DataFrame]) -> Warehouse:
    """Follow the fact's foreign keys to the dimensions it is filtered and
    grouped by, giving the same fact columns an in-memory build carries."""
    f = tables[FACT_TABLE]
    comp = tables["companies"].select(F.col("company_id").alias("_company"), "company_name", "company_size")
    loc = tables["locations"].select("location_id", "city", "remote_status")
    hir = tables["hirers"].select("hirer_id", "hiring_team_name", "hirer_job_title")
    jt = tables["job_types"].select("job_type_id", "job_type")
    sec = tables["sectors"].select("sector_id", "sector")
    exp = tables["expertise"].select("expertise_id", "expertise")
    cond = tables["job_conditions"].select("condition_id", "promoted_status", "easy_apply_status",
                                            "is_reposted", "time_posted")
    view = (f.join(comp, F.col("company_id") == F.col("_company"), "left").join(loc, "location_id", "left")
            .join(hir, "hirer_id", "left").join(jt, "job_type_id", "left")
            .join(sec, "sector_id", "left").join(exp, "expertise_id", "left")
            .join(cond, "condition_id", "left")
            # a name without a company row is no link
            .withColumn("company_id", F.col("_company")).drop("_company"))
    return Warehouse(job_listings=view, **{t: tables[t] for t in WAREHOUSE_TABLES if t != FACT_TABLE})
