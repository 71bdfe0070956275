"""Comparing what the sources of postings know of each job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import text as X
from hirelake.operators import cleaning
from hirelake.operators.analytics import identified
from hirelake.operators.extraction import card_fields, hirer_fields, insight_fields, page_job_ids, result_pages, url_job_id
from hirelake.session import staged

SOURCES = ["pages", "file_records", "raw_records"]
#: Fields that both a stored page and a clean record show.
COMPARED = ["job_title", "company_name", "company_size", "sector", "remote_status", "job_type", "expertise", "hiring_team_name"]


def _captured_jobs(records: DataFrame) -> DataFrame:
    """job_id and captured_at of every distinct raw record."""
    jobs = cleaning.flat_postings(records, [*cleaning.RECORD_KEY, "batch_ts"], ["jobID"])
    return cleaning.with_job_id(cleaning.distinct_records(jobs)).select("job_id", F.col("batch_ts").alias("captured_at"))


def reconcile_posting_sources(pages: DataFrame, file_records: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per job id named by a stored page (as the opened posting), a record of a
    batch file or a raw record: the number of each, and the first and last capture.

    Jobs without raw records were opened or filed but never landed.  Pages and records
    without a job id are left out; a null capture time is ignored."""
    opened = page_job_ids(pages, ("captured_at",)).select(F.col("source_job_id").alias("job_id"), "captured_at")
    found = reduce(DataFrame.unionByName, [df.withColumn("source", F.lit(name)) for name, df in
                                           zip(SOURCES, [opened, _captured_jobs(file_records), _captured_jobs(raw)], strict=True)])
    return (found.filter("job_id is not null").groupBy("job_id")
            .agg(*[F.count_if(F.col("source") == name).alias(name) for name in SOURCES],
                 F.min("captured_at").alias("first_captured"), F.max("captured_at").alias("last_captured")))


def _shown(values: dict[str, Column]) -> Column:
    """The compared fields without space around them; NULL where nothing is said."""
    bare = {name: X.strip_unicode(values[name]) for name in COMPARED}
    return F.struct(*[F.when(~c.isin("", *(["Unknown", "Not Available"] if name == "hiring_team_name" else [])), c).alias(name) for name, c in bare.items()])


def extraction_drift(parts: DataFrame, records: DataFrame) -> DataFrame:
    """field, week_start, pages, only_page, only_raw and different: how the fields of stored
    pages differ from the clean record captured nearest to each page, per week of the pages.

    Of two records equally near the earlier one is compared.  Pages without an opened job,
    without results or without any record of their job are left out."""
    card = card_fields(F.get(F.col("dom.cards"), F.col("card_index")))
    pages = staged(result_pages(parts).select(X.digits_to_long(url_job_id(F.col("url"))).alias("job_id"), F.unix_micros("captured_at").alias("at"),
                                              X.monday_of(X.utc_date("captured_at")).alias("week_start"),
                                              _shown({**insight_fields(), **hirer_fields(), "job_title": card["job_title"], "company_name": card["company_name"]}).alias("page"))
                   .filter("job_id is not null"), "page-fields")
    landed = (identified(records).join(pages.select("job_id").distinct(), "job_id", "left_semi").groupBy("job_id", F.unix_micros("batch_ts").alias("at"))
              .agg(F.min_by(_shown({name: F.col(name) for name in COMPARED}), F.struct("batch_id", "record_pos")).alias("_v"))
              .select("job_id", "at", F.struct("at", "_v").alias("raw")))
    both = landed.unionByName(pages, allowMissingColumns=True)
    is_page = F.col("page").isNotNull()
    nearest = lambda *order: F.last("raw", ignorenulls=True).over(Window.partitionBy("job_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sides = both.withColumns({"_before": nearest("at", is_page), "_after": nearest(F.desc("at"), is_page)}).filter(is_page)
    earlier = F.col("_after").isNull() | (F.col("at") - F.col("_before.at") <= F.col("_after.at") - F.col("at"))
    compared = sides.withColumn("_r", F.when(earlier, F.col("_before")).otherwise(F.col("_after"))).filter("_r is not null")
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col("page")[name].alias("page"), F.col("_r._v")[name].alias("raw")) for name in COMPARED])
    page, raw = F.col("_f.page"), F.col("_f.raw")
    return compared.select("week_start", F.explode(fields).alias("_f")).groupBy("_f.field", "week_start").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(page.isNotNull() & raw.isNull()).alias("only_page"),
        F.count_if(page.isNull() & raw.isNotNull()).alias("only_raw"), F.count_if(page != raw).alias("different"))
