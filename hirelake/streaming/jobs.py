"""Structured Streaming jobs over a landing folder of raw-record Parquet files.

Every job takes the landing folder, its output folder(s) and a checkpoint
folder, runs with ``trigger(availableNow=True)`` (process what has landed,
then stop) and can be started again at any time: progress and state live in
the checkpoint, and every sink is exactly-once (file sinks commit through
their metadata log; ``foreachBatch`` sinks overwrite the partition of their
epoch, so a replayed epoch rewrites the same rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions import text as X
from hirelake.operators import analytics as AN
from hirelake.operators import cleaning, extraction
from hirelake.plans.tables import JOB_PAGES
from hirelake.schemas import CLEAN_FIELDS, PROCESSED_ZONE, RAW_RECORD, RAW_ZONE
from hirelake.sources import pages as PG
from hirelake.sources.lake import ZONE_READ, ZONE_WRITE

LATE_AFTER = "48 hours"
RECORD_KEY = ["batch_id", "record_pos"]
#: Files at most that one micro-batch adds to a category-day of the processed zone.
DAY_FILES = 4


def raw_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed raw records as a stream, oldest files first."""
    return (spark.readStream.schema(RAW_RECORD).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


# --------------------------------------------------------------------------- de-duplication


def dedup_records(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Emit each (batch_id, record_pos) once, however late a second landing
    comes.  The seen keys are the query's state (RocksDB-backed when the
    session uses that provider)."""
    stream = raw_stream(spark, landing, files_per_trigger).dropDuplicates(RECORD_KEY)
    _run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", sink).outputMode("append"))


def read_dedup_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(RAW_RECORD).parquet(sink)


# --------------------------------------------------------------------------- processed zone


def processed_zone_stream(spark: SparkSession, landing: str, zone: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Clean landed records and append them to the processed zone, which is
    partitioned by category and capture date."""
    records = raw_stream(spark, landing, files_per_trigger).dropDuplicates(RECORD_KEY)
    clean = cleaning.clean_postings(records, ["job_category", "batch_ts", "batch_id", "record_pos"])
    rows = clean.select("job_category", X.utc_date("batch_ts").alias("ingest_date"), "batch_id", "record_pos",
                        *CLEAN_FIELDS)
    # The de-duplication deals every category-day to all tasks, and each would write a small file for it.
    rows = rows.repartition("job_category", "ingest_date", F.pmod(F.xxhash64("batch_id"), F.lit(DAY_FILES)))
    _run(rows.writeStream.format("json").options(**ZONE_WRITE).option("checkpointLocation", checkpoint).option("path", zone)
         .partitionBy("job_category", "ingest_date").outputMode("append"))


def read_processed_zone(spark: SparkSession, zone: str) -> DataFrame:
    return spark.read.schema(PROCESSED_ZONE).options(**ZONE_READ).json(zone).select([f.name for f in PROCESSED_ZONE.fields])


# --------------------------------------------------------------------------- daily counts with lateness


def _is_late() -> F.Column:
    return F.col("landed_at") > F.col("batch_ts") + F.expr(f"INTERVAL {LATE_AFTER}")


def daily_counts_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Per (category, capture day): distinct on-time records and distinct job
    ids, counted incrementally; records landing more than 48 hours after
    capture go to a side output instead.

    The on-time stream carries a 48-hour event-time watermark, and both
    de-duplications keep their keys only within it, so state is bounded by the
    lateness limit.  Each epoch appends its per-group increments under
    ``epoch=<id>`` (replays overwrite the same partition)."""
    base = raw_stream(spark, landing, files_per_trigger).withColumn("capture_date", X.utc_date("batch_ts"))
    late = base.filter(_is_late()).select("job_category", "capture_date", *RECORD_KEY, "batch_ts", "landed_at")
    _run(late.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/late")
         .option("path", f"{out}/late").outputMode("append"))

    on_time = base.filter(~_is_late())
    records = (on_time.withWatermark("batch_ts", LATE_AFTER).dropDuplicatesWithinWatermark(RECORD_KEY)
               .select("job_category", "capture_date", F.lit(1).alias("_r"), F.lit(0).alias("_p")))
    flat = cleaning.flat_postings(on_time, ["job_category", "capture_date", "batch_ts"])
    jobs = (flat.filter(F.col("jobID").isNotNull() & (F.col("jobID") != ""))
            .withWatermark("batch_ts", LATE_AFTER)
            .dropDuplicatesWithinWatermark(["job_category", "capture_date", "jobID"])
            .select("job_category", "capture_date", F.lit(0).alias("_r"), F.lit(1).alias("_p")))

    def write_increments(batch: DataFrame, epoch: int) -> None:
        inc = (batch.groupBy("job_category", "capture_date")
               .agg(F.sum("_r").cast("long").alias("records"), F.sum("_p").cast("long").alias("postings"))
               .withColumn("epoch", F.lit(epoch)))
        (inc.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(f"{out}/increments"))

    _run(records.unionByName(jobs).writeStream.foreachBatch(write_increments)
         .option("checkpointLocation", f"{checkpoint}/counts").outputMode("append"))


INCREMENTS = T.StructType([
    T.StructField("job_category", T.StringType()), T.StructField("capture_date", T.DateType()),
    T.StructField("records", T.LongType()), T.StructField("postings", T.LongType()),
    T.StructField("epoch", T.LongType()),
])
LATE = T.StructType([
    T.StructField("job_category", T.StringType()), T.StructField("capture_date", T.DateType()),
    T.StructField("batch_id", T.LongType()), T.StructField("record_pos", T.IntegerType()),
    T.StructField("batch_ts", T.TimestampType()), T.StructField("landed_at", T.TimestampType()),
])


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final counts: summed increments next to distinct late records."""
    key = ["job_category", "capture_date"]
    counted = (spark.read.schema(INCREMENTS).parquet(f"{out}/increments").groupBy(*key)
               .agg(F.sum("records").alias("records"), F.sum("postings").alias("postings")))
    late = (spark.read.schema(LATE).parquet(f"{out}/late").select(*key, *RECORD_KEY).distinct()
            .groupBy(*key).agg(F.count(F.lit(1)).alias("late_dropped")))
    return counted.join(late, key, "full_outer").select(
        *key, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("records", "postings", "late_dropped")])


# --------------------------------------------------------------------------- current state upsert

CURRENT = T.StructType([
    T.StructField("job_id", T.LongType()), T.StructField("last_seen_ts", T.TimestampType()),
    T.StructField("company_name", T.StringType()), T.StructField("job_title", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("applicant_count", T.IntegerType()),
    T.StructField("is_reposted", T.StringType()), T.StructField("captures", T.LongType()),
    T.StructField("_order", T.StructType([T.StructField("batch_ts", T.TimestampType()),
                                          T.StructField("batch_id", T.LongType()),
                                          T.StructField("record_pos", T.IntegerType())])),
])


#: Parts of the current-postings table; a job always stays in the same one.
BUCKETS = 64
PLACES = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("version", T.LongType())])


def _committed_versions(spark: SparkSession, folder: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def bucket_versions(spark: SparkSession, table: str, before: int | None = None) -> dict[int, int]:
    """The epoch that wrote each bucket last, as of the newest epoch (older than ``before`` when given)."""
    versions = [v for v in _committed_versions(spark, f"{table}/places") if before is None or v < before]
    if not versions:
        return {}
    return {r["bucket"]: r["version"] for r in spark.read.schema(PLACES).parquet(f"{table}/places/v={versions[-1]}").collect()}


def _read_buckets(spark: SparkSession, table: str, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], CURRENT)
    return spark.read.schema(CURRENT).parquet(*[f"{table}/rows/v={v}/bucket={b}" for b, v in versions.items()])


def current_postings_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Upsert each job's latest captured state as batches land.

    Records are de-duplicated by key in the stream's state, so a re-landed
    batch adds no captures.  A job's state is replaced only by a record later in
    (batch_ts, batch_id, record_pos) order, and captures are added.  An epoch
    rewrites the buckets that hold its jobs, then writes where the newest rows of
    every bucket are: that commits it, and a replayed epoch starts from the same state."""
    records = raw_stream(spark, landing, files_per_trigger).dropDuplicates(RECORD_KEY)
    clean = cleaning.clean_postings(records, ["batch_ts", "batch_id", "record_pos"], fields=["jobID", "company_name", "job_title", "city", "applicants", "is_reposted"])
    rows = (clean.withColumns({"job_id": X.digits_to_long("jobID"),
                               "applicant_count": X.applicant_count("applicants")})
            .select("job_id", "batch_ts", "batch_id", "record_pos", "company_name", "job_title", "city",
                    "applicant_count", "is_reposted"))
    bucket = F.pmod(F.xxhash64("job_id"), F.lit(BUCKETS)).cast("int")

    def merge(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        incoming = AN.current_state_rows(batch).persist()
        touched = {r["bucket"] for r in incoming.select(bucket.alias("bucket")).distinct().collect()}
        known = bucket_versions(session, table, before=epoch)
        current = _read_buckets(session, table, {b: v for b, v in known.items() if b in touched})
        merged = AN.upsert_current_state(current, incoming).withColumn("bucket", bucket)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/rows/v={epoch}")
        incoming.unpersist()
        places = session.createDataFrame(sorted((known | dict.fromkeys(touched, epoch)).items()), PLACES)
        places.coalesce(1).write.mode("overwrite").parquet(f"{table}/places/v={epoch}")

    _run(rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).outputMode("append"))


def read_current_postings(spark: SparkSession, table: str) -> DataFrame:
    return _read_buckets(spark, table, bucket_versions(spark, table)).drop("_order")


# --------------------------------------------------------------------------- page extraction


def page_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(JOB_PAGES).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def page_extraction_stream(spark: SparkSession, landing: str, zone: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Turn captured result pages into raw records as they land, appending to
    a raw zone partitioned by category and capture date."""
    parts = PG.dom_pass(page_stream(spark, landing, files_per_trigger),
                        keep=["page_id", "url", "captured_at", "job_category", "card_index"])
    records = extraction.raw_records(parts).withColumn("ingest_date", X.utc_date("batch_ts"))
    rows = records.select([f.name for f in RAW_ZONE.fields])
    _run(rows.writeStream.format("json").options(**ZONE_WRITE).option("checkpointLocation", checkpoint).option("path", zone)
         .partitionBy("job_category", "ingest_date").outputMode("append"))


def read_page_zone(spark: SparkSession, zone: str) -> DataFrame:
    return spark.read.schema(RAW_ZONE).options(**ZONE_READ).json(zone).select([f.name for f in RAW_ZONE.fields])
