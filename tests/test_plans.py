"""Physical plans: cleaning stays in the JVM with one exchange, scans read only
the columns a job needs, and zone reads prune partitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hirelake.plans import batch, tables as TB
from hirelake.sources import lake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_native_with_one_exchange(spark, sf_small):
    p = plan(batch.clean_postings(spark, sf_small))
    assert not any(n in p for n in PYTHON_NODES)
    assert p.count("Exchange") == 1


def test_scans_read_only_needed_columns(spark, sf_small):
    p = plan(batch.posting_experience(spark, sf_small))
    assert "ReadSchema: struct<batch_id:bigint,record_pos:int,specific_description:string>" in p
    p = plan(batch.page_job_ids(spark, sf_small))
    assert "ReadSchema: struct<page_id:bigint,url:string>" in p


def test_payloads_are_parsed_once_with_the_fields_needed(spark, sf_small):
    assert plan(batch.clean_postings(spark, sf_small)).count("from_json") == 5
    p = plan(batch.dim_job_types(spark, sf_small))
    assert p.count("from_json") == 1
    assert "ArrayType(StructType(StructField(job_type,StringType,true))" in p


def test_reports_have_no_python(spark, sf_small):
    assert not any(n in plan(batch.jobs_by_company(spark, sf_small)) for n in PYTHON_NODES)


def test_zone_reads_prune_partitions(spark, sf_small, workdir):
    path = os.path.join(workdir, "zone")
    lake.write_processed_zone(TB.raw_postings(spark, sf_small), path)
    zone = lake.read_processed_zone(spark, path)
    day = zone.select("ingest_date").first()[0]
    p = plan(zone.filter((F.col("ingest_date") == F.lit(day)) & (F.col("job_category") == "x")))
    assert "PartitionFilters: [isnotnull(ingest_date" in p or "PartitionFilters: [isnotnull(job_category" in p
