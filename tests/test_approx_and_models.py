"""Approximate aggregates within their error bounds, and the models' hold-out rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelake.operators import analytics as AN
from hirelake.operators import approx, cleaning
from hirelake.plans import tables as TB


@pytest.fixture(scope="module")
def records(spark, sf_medium):
    return AN.job_records(cleaning.clean_with_lineage(TB.raw_postings(spark, sf_medium))).cache()


def _within(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_estimates(records):
    est = {r["sector"]: r["companies_estimate"] for r in approx.approx_distinct_companies_by_sector(records).collect()}
    exact = {r["sector"]: r["n"] for r in records.groupBy("sector").agg(F.count_distinct("company_name").alias("n")).collect()}
    assert set(est) == set(exact) and all(_within(est[k], exact[k]) for k in exact)
    est = {(r[0], r[1]): r[2] for r in approx.approx_distinct_jobs_per_day(records).collect()}
    exact = {(r[0], r[1]): r[2] for r in records.filter(F.col("job_id").isNotNull())
             .groupBy("job_category", "capture_date").agg(F.count_distinct("job_id")).collect()}
    assert set(est) == set(exact) and all(_within(est[k], exact[k]) for k in exact)


def test_quantiles_fall_in_their_rank_window(spark, sf_medium):
    facts = TB.warehouse(spark, sf_medium).job_listings.select("job_type", "applicants").toPandas()
    got = {r["job_type"]: r for r in approx.approx_applicant_quantiles(
        TB.warehouse(spark, sf_medium).job_listings).collect()}
    for jt, g in facts.groupby(facts.job_type.fillna("<none>")):
        row = got[None if jt == "<none>" else jt]
        values, n = sorted(g.applicants), len(g)
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            below = sum(x < v for x in values)
            upto = sum(x <= v for x in values)
            assert below <= q * n + 0.01 * n and upto >= q * n - 0.01 * n, (jt, name)


def test_top_skills_bounds(records):
    pairs = (records.filter(F.col("job_id").isNotNull())
             .select(F.explode(F.array_distinct("list_of_skills")).alias("skill"), "job_id").distinct())
    exact = {r["skill"]: r["c"] for r in pairs.groupBy("skill").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(exact.values())
    got = {r["skill"]: r["count_estimate"] for r in approx.approx_top_skills(records).collect()}
    assert all(s in got for s, c in exact.items() if c >= total / 20)
    assert all(exact[s] >= total / 20 - total / 100 and abs(got[s] - exact[s]) <= total / 100 for s in got)


def test_top_skills_do_not_pass_through_one_task(records):
    plan = approx.approx_top_skills(records)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan


def test_models_read_the_latest_records_from_one_written_table(spark, sf_small):
    from hirelake.plans import batch
    files = batch.description_topic_clusters(spark, sf_small).inputFiles()
    assert files and not any("raw_postings" in f for f in files)
