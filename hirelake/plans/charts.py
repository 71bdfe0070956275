"""All charts of many dashboard requests in one job.

The charts of a request are counts and averages per label, which
``hirelake.plans.serving`` reads off running totals.  The ten top companies depend
on the date range alone: each distinct range is read off running totals per
company, and only the best ten of a batch of companies go on.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.warehouse import Warehouse
from hirelake.plans.serving import NO_DAY, answer_filters, distinct_filters, validate_requests
from hirelake.session import ship_by_value, staged

ship_by_value(sys.modules[__name__])

#: Companies and date ranges compared at once.
COMPANIES, RANGES = 1000, 500


def facets() -> dict[str, tuple[Column, str, str | None]]:
    """Label of a fact, the report that counts it, and the one that averages its applicants."""
    place = F.when(F.col("city").isNotNull(), F.concat_ws(" | ", "city", "remote_status"))
    return {
        "location": (place, "jobs_by_location", None),
        "remote_status": (F.col("remote_status"), "jobs_by_remote_status", None),
        "sector": (F.col("sector"), "jobs_by_sector", "avg_applicants_by_sector"),
        "job_type": (F.col("job_type"), "jobs_by_job_type", "avg_applicants_by_job_type"),
        "date": (F.date_format("capture_date", "yyyy-MM-dd"), "jobs_over_time", None),
        "promotion": (F.col("promoted_status"), "jobs_by_promotion", None),
        "easy_apply": (F.col("easy_apply_status"), "jobs_by_easy_apply", None),
        "company_size": (F.col("company_size"), "jobs_by_company_size", None),
    }


def _chart_rows(facts: DataFrame, filters: DataFrame) -> DataFrame:
    """leader, report, label, metric_value of every chart but the top companies."""
    labels = F.array(*[F.struct(F.lit(name).alias("facet"), label.alias("label")) for name, (label, _, _) in facets().items()])
    charts = []
    for name, (_, counted, averaged) in facets().items():
        row = [F.when((F.col("facet") == name) & F.col("label").isNotNull(), F.struct(F.lit(counted).alias("report"), F.col("n").cast("double").alias("metric_value")))]
        if averaged:
            row.append(F.when(F.col("facet") == name, F.struct(F.lit(averaged).alias("report"), F.try_divide("s", "n").cast("double").alias("metric_value"))))
        charts += row
    return answer_filters(facts, filters, labels).select("leader", "label", F.explode(F.array_compact(F.array(*charts))).alias("_c")).select("leader", "_c.report", "label", "_c.metric_value")


def top_companies_by_range(facts: DataFrame, ranges: list[tuple[int | None, int | None]], top: int = 10) -> DataFrame:
    """range (place in ``ranges``, pairs of days, null for all facts), company_name and
    job_count of the ``top`` companies with most facts in it, ties to the smaller name, null last."""
    days = (facts.filter("company_id is not null").groupBy("company_id", "company_name", F.coalesce(F.unix_date("capture_date"), F.lit(NO_DAY)).alias("day")).count()
            .groupBy("company_id", "company_name").agg(F.collect_list("day").alias("days"), F.collect_list("count").alias("counts")))
    firsts = np.array([NO_DAY if a is None else a for a, _ in ranges], np.int64)
    lasts = np.array([2 ** 31 if b is None else b for _, b in ranges], np.int64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), COMPANIES):
                part = batch.slice(start, COMPANIES)
                lengths = np.asarray(part["days"].value_lengths())
                known, place = np.unique(np.asarray(part["days"].flatten()), return_inverse=True)
                totals = np.zeros((len(part), len(known) + 1), np.int64)
                totals[np.repeat(np.arange(len(part)), lengths), place + 1] = np.asarray(part["counts"].flatten())
                totals = totals.cumsum(1)
                for block in range(0, len(ranges), RANGES):
                    i = np.searchsorted(known, firsts[block:block + RANGES], "left")
                    j = np.maximum(i, np.searchsorted(known, lasts[block:block + RANGES], "right"))
                    counts = totals[:, j] - totals[:, i]
                    # Companies come in the order of their names, so a stable sort breaks ties by name.
                    order = np.argsort(-counts, axis=0, kind="stable")[:top]
                    column = np.broadcast_to(np.arange(order.shape[1]), order.shape)
                    yield pa.RecordBatch.from_arrays([pa.array((column + block).ravel(), pa.int32()), part["company_name"].take(pa.array(order.ravel())),
                                                      pa.array(counts[order, column].ravel())], ["range", "company_name", "job_count"])

    places = Window.partitionBy("range").orderBy(F.desc("job_count"), F.asc_nulls_last("company_name"))
    return (days.sortWithinPartitions(F.asc_nulls_last("company_name")).mapInArrow(best, "range int, company_name string, job_count long")
            .withColumn("place", F.row_number().over(places)).filter(F.col("place") <= top).drop("place"))


def serve_charts(w: Warehouse, requests: DataFrame) -> DataFrame:
    """request_id, report, label and metric_value of every chart of every valid
    request, as the single reports give them under the request's filters.  Every
    label is there: a count is 0 and an average NULL where nothing matches."""
    led = distinct_filters(validate_requests(requests))
    filters = led.filter("request_id = leader").drop("request_id")
    facts = staged(w.job_listings.select("company_id", "company_name", "company_size", "city", "remote_status", "sector", "job_type", "promoted_status",
                                         "easy_apply_status", "capture_date", "applicants"), "facts")
    # Distinct date ranges are bounded by pairs of calendar days, whatever the number of requests.
    ranges = [tuple(r) for r in filters.select("start", "end").distinct().collect()]
    places = w.job_listings.sparkSession.createDataFrame([(k, *r) for k, r in enumerate(ranges)], "range int, first int, last int")
    tops = (top_companies_by_range(facts, ranges).join(places, "range")
            .join(filters, F.col("first").eqNullSafe(F.col("start")) & F.col("last").eqNullSafe(F.col("end")))
            .select("leader", F.lit("top_companies").alias("report"), F.col("company_name").alias("label"), F.col("job_count").cast("double").alias("metric_value")))
    charts = _chart_rows(facts, filters).unionByName(tops)
    return charts.join(led.select("leader", "request_id"), "leader").select("request_id", "report", "label", "metric_value")
