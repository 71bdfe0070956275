"""What promotion and easy application are worth in applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Treatment: the status column that marks it, its treated value, and the other status column.
TREATMENTS = {
    "promoted": ("promoted_status", "Promoted", "easy_apply_status"),
    "easy_apply": ("easy_apply_status", "Easy Apply", "promoted_status"),
}
ALIKE = ["sector", "job_type", "time_posted"]


def promotion_effect(jobs: DataFrame) -> DataFrame:
    """treatment, effect (applicants more than comparable jobs have), standard_error,
    compared_jobs and left_out, one row per treatment.

    ``jobs`` holds one row per job.  Jobs are comparable if they agree in ALIKE and the
    other status.  The difference of means within each group of comparable jobs is
    weighted by the group's treated jobs; groups with fewer than two treated or two
    untreated jobs are left out.  Jobs without a status take no part."""
    known = jobs.filter("promoted_status is not null and easy_apply_status is not null")
    cases = F.array(*[F.struct(F.lit(name).alias("treatment"), (F.col(status) == value).alias("treated"), F.col(other).alias("other"))
                      for name, (status, value, other) in TREATMENTS.items()])
    count = F.col("applicant_count").cast("double")
    treated, untreated = F.when(F.col("_t.treated"), count), F.when(~F.col("_t.treated"), count)
    groups = (known.select(*ALIKE, "applicant_count", F.explode(cases).alias("_t")).groupBy("_t.treatment", "_t.other", *ALIKE)
              .agg(F.count(treated).alias("n1"), F.avg(treated).alias("m1"), F.var_samp(treated).alias("v1"),
                   F.count(untreated).alias("n0"), F.avg(untreated).alias("m0"), F.var_samp(untreated).alias("v0")))
    compared = (F.col("n1") >= 2) & (F.col("n0") >= 2)
    n1 = F.when(compared, F.col("n1"))
    found = groups.groupBy("treatment").agg(
        (F.sum(n1 * (F.col("m1") - F.col("m0"))) / F.sum(n1)).alias("effect"),
        (F.sqrt(F.sum(n1 * n1 * (F.col("v1") / F.col("n1") + F.col("v0") / F.col("n0")))) / F.sum(n1)).alias("standard_error"),
        F.sum(n1).alias("compared_jobs"), F.sum(F.when(~compared, F.col("n1"))).alias("left_out"))
    every = jobs.sparkSession.range(1).select(F.explode(F.array(*[F.lit(name) for name in TREATMENTS])).alias("treatment"))
    return every.join(found, "treatment", "left").fillna(0, ["compared_jobs", "left_out"]).select("treatment", "effect", "standard_error", "compared_jobs", "left_out")
