"""The star schema: incremental loads, idempotence, links and legacy lookups."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hirelake.operators import cleaning
from hirelake.operators.warehouse import FACT_OUTPUT, build_warehouse
from hirelake.plans import loads, tables as TB
from hirelake.sources import warehouse_store as WS
from hirelake.schemas import DIMENSION_TABLES
from tests.rows import raw_frame, record

NATURAL = {
    "companies": ["company_name", "company_size", "first_seen_ts"],
    "locations": ["city", "remote_status"],
    "hirers": ["hiring_team_name", "hirer_job_title"],
    "job_types": ["job_type"], "sectors": ["sector"], "expertise": ["expertise"],
    "job_descriptions": ["job_description", "list_of_skills"],
    "job_conditions": ["promoted_status", "easy_apply_status", "is_reposted", "time_posted", "scrapping_date"],
}


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_incremental_equals_full_and_reruns_add_nothing(spark, sf_small, workdir):
    raw = TB.raw_postings(spark, sf_small)
    cut = raw.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    early = raw.filter(F.col("landed_at") <= F.lit(cut))
    step, full = os.path.join(workdir, "step"), os.path.join(workdir, "full")
    loads.load_records(spark, early, step)
    after_step = counts(loads.load_records(spark, raw, step))
    after_full = counts(loads.load_records(spark, raw, full))
    assert after_step == after_full
    assert counts(loads.load_records(spark, raw, full)) == after_full
    for t in DIMENSION_TABLES:
        assert rows(WS.read_table(spark, step, t), NATURAL[t]) == rows(WS.read_table(spark, full, t), NATURAL[t])
    memory = build_warehouse(cleaning.clean_with_lineage(raw))
    for t in DIMENSION_TABLES:
        assert rows(getattr(memory, t), NATURAL[t]) == rows(WS.read_table(spark, full, t), NATURAL[t])
    stored = WS.star_view(WS.read_tables(spark, full)).job_listings.withColumnRenamed("scrapping_date", "x")
    cols = [c for c in FACT_OUTPUT if c not in ("capture_date",)]
    assert rows(stored, cols) == rows(memory.job_listings, cols)


def test_fact_links_never_multiply_and_follow_full_keys(spark, sf_small):
    w = TB.warehouse(spark, sf_small)
    facts = w.job_listings
    distinct = cleaning.clean_with_lineage(TB.raw_postings(spark, sf_small)).distinct().count()
    assert facts.count() <= distinct
    assert facts.select("job_listing_id").distinct().count() == facts.count()
    linked = facts.filter(F.col("location_id").isNotNull())
    assert linked.join(w.locations, "location_id", "left_anti").count() == 0
    assert facts.filter(F.col("city").isNull() & F.col("location_id").isNotNull()).count() == 0
    # blank remote statuses are read as 'Unknown' before the location link
    assert facts.filter(F.col("location_id").isNotNull() & (F.col("remote_status") == "")).count() == 0


def test_legacy_fact_uses_first_created_rows(spark, sf_small):
    w = TB.warehouse(spark, sf_small, legacy=True)
    f = w.job_listings
    assert f.filter(F.col("years_experience").isNull()).count() == 0
    first_remote = (w.locations.groupBy("city").agg(F.min_by("remote_status", "first_seen").alias("first")))
    joined = f.filter(F.col("location_id").isNotNull()).join(first_remote, "city")
    assert joined.filter(F.col("remote_status") != F.col("first")).count() == 0


def test_batch_file_load_is_idempotent(spark, sf_small, workdir):
    files = TB.read_table(spark, sf_small, "batch_files")
    root = os.path.join(workdir, "files")
    outcome = {r["file_path"]: (r["status"], r["records"]) for r in loads.load_batch_files(spark, files, root).collect()}
    first = counts(loads.table_counts(spark, root))
    loads.load_batch_files(spark, files.unionAll(files.limit(2)), root)   # a rerun with two files twice
    assert counts(loads.table_counts(spark, root)) == first
    assert all(s in ("loaded", "empty", "rejected") for s, _ in outcome.values())
    assert all(n == 0 for s, n in outcome.values() if s != "loaded")


def test_older_key_layout_is_refused(spark, workdir):
    spark.createDataFrame([(1, "Acme")], "company_id long, company_name string").write.parquet(os.path.join(workdir, "companies"))
    with pytest.raises(ValueError, match="older layout"):
        loads.load_records(spark, raw_frame(spark, [record(1, 0)]), workdir)
