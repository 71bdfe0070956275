"""Streaming jobs end where the batch jobs end, also across a restart."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelake.operators import analytics as AN
from hirelake.operators import cleaning
from hirelake.plans import tables as TB
from hirelake.streaming import jobs
from tests.rows import T0, raw_frame, record


def land(spark, df, landing, order, parts):
    """Write ``df`` as ``parts`` files in ``order``, one append per file."""
    bounds = df.select(F.ntile(parts).over(Window.orderBy(order)).alias("_n"), *df.columns)
    for n in range(1, parts + 1):
        bounds.filter(F.col("_n") == n).drop("_n").coalesce(1).write.mode("append").parquet(landing)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_dedup_and_processed_zone_across_restart(spark, sf_small, workdir):
    raw = TB.raw_postings(spark, sf_small)
    landing = os.path.join(workdir, "landing")
    half = raw.filter(F.col("landed_at") < F.lit(raw.agg(F.percentile_approx("landed_at", 0.5)).first()[0]))
    land(spark, half, landing, "landed_at", 2)
    sink, ck = os.path.join(workdir, "dedup"), os.path.join(workdir, "dedup-ck")
    zone, zck = os.path.join(workdir, "zone"), os.path.join(workdir, "zone-ck")
    jobs.dedup_records(spark, landing, sink, ck)
    jobs.processed_zone_stream(spark, landing, zone, zck)
    land(spark, raw.subtract(half), landing, "landed_at", 3)
    land(spark, raw.filter(F.col("record_pos") < 3), landing, "landed_at", 1)   # a batch landing again
    jobs.dedup_records(spark, landing, sink, ck)
    jobs.processed_zone_stream(spark, landing, zone, zck)
    cols = raw.columns
    assert _rows(jobs.read_dedup_sink(spark, sink), cols) == _rows(raw.distinct(), cols)
    streamed = jobs.read_processed_zone(spark, zone)
    assert streamed.count() == raw.select("batch_id", "record_pos").distinct().count()
    batch = cleaning.clean_postings(cleaning.distinct_records(raw))
    key_cols = ["batch_id", "record_pos", "jobID", "city", "applicants", "years_experience"]
    assert _rows(streamed, key_cols) == _rows(batch, key_cols)


def test_current_state_and_daily_counts(spark, sf_small, workdir):
    raw = TB.raw_postings(spark, sf_small)
    landing = os.path.join(workdir, "landing")
    land(spark, raw, landing, "landed_at", 4)
    table, ck = os.path.join(workdir, "current"), os.path.join(workdir, "current-ck")
    jobs.current_postings_stream(spark, landing, table, ck)
    streamed = jobs.read_current_postings(spark, table)
    batch = AN.current_posting_state(AN.job_records(cleaning.clean_with_lineage(raw)))
    cols = ["job_id", "last_seen_ts", "company_name", "job_title", "city", "applicant_count", "is_reposted", "captures"]
    assert _rows(streamed, cols) == _rows(batch, cols)

    out, dck = os.path.join(workdir, "daily"), os.path.join(workdir, "daily-ck")
    jobs.daily_counts_stream(spark, landing, out, dck)
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.read_daily_counts(spark, out).collect()}
    flat = cleaning.flat_postings(cleaning.distinct_records(raw),
                                  ["job_category", "batch_ts", "landed_at", "batch_id", "record_pos"])
    late = F.col("landed_at") > F.col("batch_ts") + F.expr("INTERVAL 48 HOURS")
    want_df = flat.groupBy("job_category", F.to_date("batch_ts").alias("d")).agg(
        F.count_if(~late).alias("records"),
        F.count_distinct(F.when(~late & (F.col("jobID") != ""), F.col("jobID"))).alias("postings"),
        F.count_if(late).alias("late"))
    want = {(r[0], r[1]): (r[2], r[3], r[4]) for r in want_df.collect()}
    assert got == want


def test_upsert_leaves_untouched_buckets_as_they_were(spark, workdir):
    landing, table, ck = (os.path.join(workdir, n) for n in ("landing", "table", "ck"))
    raw_frame(spark, [record(1, k, job_id=str(100 + k)) for k in range(40)]).write.parquet(landing)
    jobs.current_postings_stream(spark, landing, table, ck, 100)
    before = jobs.bucket_versions(spark, table)
    raw_frame(spark, [record(2, 0, job_id="100", title="New title", ts=T0 + timedelta(days=1))]).write.mode("append").parquet(landing)
    jobs.current_postings_stream(spark, landing, table, ck, 100)
    after = jobs.bucket_versions(spark, table)
    assert len(before) > 10 and len([b for b in after if after[b] != before[b]]) == 1
    found = {r["job_id"]: (r["job_title"], r["captures"]) for r in jobs.read_current_postings(spark, table).collect()}
    assert found == {100 + k: ("Data Analyst", 1) for k in range(1, 40)} | {100: ("New title", 2)}


def test_a_category_day_gets_few_files_however_many_tasks_there_are(spark, workdir):
    landing, zone, ck = (os.path.join(workdir, n) for n in ("landing", "zone", "ck"))
    raw_frame(spark, [record(b, k, job_id=str(k)) for b in range(10) for k in range(10)]).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        jobs.processed_zone_stream(spark, landing, zone, ck, 100)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    back = jobs.read_processed_zone(spark, zone)
    assert back.count() == 100 and len(back.inputFiles()) <= jobs.DAY_FILES
