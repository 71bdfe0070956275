"""Incremental warehouse loads.

A load reads raw records, skips batches the ledger says are loaded, cleans
the rest once (staged as Parquet in ``spark.checkpoint.dir``), merges the eight
dimensions, appends the fact last and finally records the loaded batches.
Every step is idempotent, so a run that stopped anywhere is recovered by
running it again: merges insert only absent keys and the fact appends only
absent observations.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.operators import cleaning
from hirelake.operators.warehouse import DIMENSIONS, distinct_listings, fact_rows
from hirelake.session import ensure_checkpoint_dir, scratch_path
from hirelake.sources import batch_files as BF
from hirelake.sources import warehouse_store as WS
from hirelake.schemas import FACT_TABLE, WAREHOUSE_TABLES

LEDGER = "loaded_batches"
#: What two facts with one key must agree in to be the same observation.
FACT_IDENTITY = ("source_job_id", "job_title", "applicants", "years_experience", "company_id", "location_id", "hirer_id",
                 "job_type_id", "sector_id", "expertise_id", "description_id", "condition_id")
LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("loaded_at", T.TimestampType())])


class KeyCollision(RuntimeError):
    """Two different natural keys hashed to one surrogate key."""


def _read_ledger(spark: SparkSession, root: str) -> DataFrame:
    path = WS.table_path(root, LEDGER)
    if not WS.path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _check_incoming(existing: DataFrame, incoming: DataFrame, id_col: str, key: tuple[str, ...]) -> DataFrame:
    """Incoming rows whose key is new; raises if a stored row has the same
    surrogate key but a different natural key."""
    stored = existing.select(id_col, *[F.col(k).alias(f"_s_{k}") for k in key], F.lit(True).alias("_stored"))
    joined = incoming.join(stored, id_col, "left")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in key])
    clash = joined.filter(F.col("_stored") & ~same).limit(1).count()
    if clash:
        raise KeyCollision(f"surrogate key collision in {id_col}")
    return joined.filter(F.col("_stored").isNull()).select(*incoming.columns)


def _check_unique(spark: SparkSession, root: str, keys: dict[str, str]) -> None:
    """One job over all tables: no surrogate key may appear twice in a table."""
    ids = reduce(DataFrame.unionAll, [WS.read_table(spark, root, t).select(F.lit(t).alias("t"), F.col(c).alias("id"))
                                      for t, c in keys.items()])
    dup = ids.groupBy("t", "id").count().filter(F.col("count") > 1).select("t").limit(1).collect()
    if dup:
        raise KeyCollision(f"duplicate surrogate key in {dup[0]['t']}")


def load_records(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Load raw records (raw-record layout) into the warehouse at ``root``
    and return (table_name, row_count) after the run."""
    ensure_checkpoint_dir(spark)
    WS.check_layout(spark, root)
    ledger = _read_ledger(spark, root)
    pending = raw.join(ledger.select("batch_id"), "batch_id", "left_anti")
    staging = scratch_path(spark, "clean-postings")
    cleaning.clean_with_lineage(pending).write.parquet(staging)
    clean = spark.read.parquet(staging)

    def merge(item) -> None:
        table, spec = item
        incoming = spec.incoming(clean)
        if WS.path_exists(spark, WS.table_path(root, table)):
            incoming = _check_incoming(WS.read_table(spark, root, table), incoming, spec.id_col, spec.key)
        WS.append_table(incoming, root, table)

    # The eight merges are independent Spark jobs; submitting them together
    # lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        list(pool.map(merge, DIMENSIONS.items()))

    facts = fact_rows(distinct_listings(clean), None)
    if WS.path_exists(spark, WS.table_path(root, FACT_TABLE)):
        facts = _check_incoming(WS.read_table(spark, root, FACT_TABLE), facts, "job_listing_id", FACT_IDENTITY)
    WS.append_table(facts, root, FACT_TABLE)

    loaded = pending.select("batch_id").distinct().withColumn("loaded_at", F.current_timestamp())
    loaded.write.mode("append").parquet(WS.table_path(root, LEDGER))

    keys = {table: spec.id_col for table, spec in DIMENSIONS.items()}
    keys[FACT_TABLE] = "job_listing_id"
    _check_unique(spark, root, keys)
    return table_counts(spark, root)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    parts = [WS.read_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in WAREHOUSE_TABLES]
    return reduce(DataFrame.unionAll, parts)


def load_batch_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Decode legacy batch files, keep unreadable ones in a rejects table, load
    the records, and report each file's outcome."""
    records, rejects, outcomes = BF.decode_batch_files(files)
    rejected = WS.table_path(root, "rejected_files")
    if WS.path_exists(spark, rejected):
        rejects = rejects.join(spark.read.parquet(rejected).select("file_path"), "file_path", "left_anti")
    rejects.withColumn("rejected_at", F.current_timestamp()).write.mode("append").parquet(rejected)
    load_records(spark, BF.as_raw_records(records), root)
    status = (F.when(F.col("reason").isNotNull(), "rejected")
              .when(F.col("elements") == 0, "empty").otherwise("loaded"))
    return outcomes.select(
        "file_path", status.alias("status"),
        F.when(F.col("reason").isNull(), F.col("elements")).otherwise(F.lit(0)).cast("int").alias("records"),
        F.col("layers").cast("int"))
