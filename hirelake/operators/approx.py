"""One-pass approximate aggregates: HyperLogLog++ distinct counts and
Greenwald-Khanna quantiles.  Both keep a small sketch per group, merge
sketches map-side, and never hold a group's values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.  At 1% the
# estimates stay well inside a 5% error band.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_distinct_companies_by_sector(records: DataFrame) -> DataFrame:
    return records.groupBy("sector").agg(
        F.approx_count_distinct("company_name", DISTINCT_RSD).alias("companies_estimate"))


def approx_distinct_jobs_per_day(records: DataFrame) -> DataFrame:
    ided = records.filter(F.col("job_id").isNotNull())
    return ided.groupBy("job_category", "capture_date").agg(
        F.approx_count_distinct("job_id", DISTINCT_RSD).alias("jobs_estimate"))


def approx_applicant_quantiles(facts: DataFrame) -> DataFrame:
    q = F.percentile_approx("applicants", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = facts.groupBy("job_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("job_type", "n", *[F.col("_q")[i].cast("int").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_skills(records: DataFrame, k: int = 20, share: float = 1 / 20) -> DataFrame:
    """Skills listed by at least ``share`` of all (skill, job) pairs.

    Per-skill distinct-job counts come from HLL sketches in one aggregation;
    N is the sum of the estimates.  Skills are reported when their estimate
    reaches share*N minus half the allowed error band, at most ``k`` of them
    (the report is a top-k by construction)."""
    pairs = (records.filter(F.col("job_id").isNotNull())
             .select(F.explode(F.array_distinct("list_of_skills")).alias("skill"), "job_id"))
    est = pairs.groupBy("skill").agg(F.approx_count_distinct("job_id", DISTINCT_RSD / 2).alias("count_estimate"))
    # N is a single row; the skills themselves stay spread over the tasks
    total = est.agg(F.sum("count_estimate").alias("_total"))
    cut = est.crossJoin(F.broadcast(total)).filter(
        F.col("count_estimate") >= F.col("_total") * F.lit(share - 0.005))
    return cut.select("skill", "count_estimate").orderBy(F.desc("count_estimate"), "skill").limit(k)
