"""Dashboard reports over the warehouse.

Every report takes a :class:`~hirelake.operators.warehouse.Warehouse` and a
:class:`Filters`.  Counting reports start from a dimension and keep every
dimension row: the filtered facts are counted per foreign key (a partial and
final hash aggregate, so a hot company costs nothing extra) and the counts are
left-joined onto the dimension with 0 where nothing matched.  Average reports
start from the facts and move the filter inside the aggregate, so a group
whose facts all fail the filter still appears, with a NULL average.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.warehouse import Warehouse
from hirelake.session import ensure_checkpoint_dir

DATE_RANGE_RE = re.compile(r"([0-9]{2}/[0-9]{2}/[0-9]{4}) - ([0-9]{2}/[0-9]{2}/[0-9]{4})")


def parse_date_range(text: str) -> tuple[date, date]:
    """'MM/DD/YYYY - MM/DD/YYYY' to (start, end); anything else raises ValueError."""
    m = DATE_RANGE_RE.fullmatch(text)
    if not m:
        raise ValueError(f"date range must look like MM/DD/YYYY - MM/DD/YYYY: {text!r}")
    start, end = (datetime.strptime(p, "%m/%d/%Y").date() for p in m.groups())
    return start, end


@dataclass(frozen=True)
class Filters:
    """Optional report filters; None or '' means no filter."""
    date_range: str | None = None
    company: str | None = None
    location: str | None = None
    job_type: str | None = None
    min_applicants: int | None = None
    max_applicants: int | None = None

    def dates_only(self) -> "Filters":
        return Filters(date_range=self.date_range)

    def predicate(self) -> Column:
        """One Column predicate over the facts' linked attributes.  A NULL
        attribute never matches a given filter."""
        preds: list[Column] = []
        if self.date_range:
            start, end = parse_date_range(self.date_range)
            preds.append(F.col("capture_date").between(F.lit(start), F.lit(end)))
        if self.company:
            preds.append(F.col("company_name") == F.lit(self.company))
        if self.location:
            preds.append(F.col("city") == F.lit(self.location))
        if self.job_type:
            preds.append(F.col("job_type") == F.lit(self.job_type))
        if self.min_applicants is not None:
            preds.append(F.col("applicants") >= F.lit(self.min_applicants))
        if self.max_applicants is not None:
            preds.append(F.col("applicants") <= F.lit(self.max_applicants))
        return reduce(lambda a, b: a & b, preds, F.lit(True))


NO_FILTERS = Filters()


def _counted(w: Warehouse, dim: DataFrame, id_col: str, f: Filters) -> DataFrame:
    """Dimension rows with ``job_count``: their linked facts passing ``f``."""
    counts = (w.job_listings.filter(F.col(id_col).isNotNull() & f.predicate())
              .groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")))
    return (dim.join(counts, id_col, "left")
            .withColumn("job_count", F.coalesce(F.col("_n"), F.lit(0)).cast("long")).drop("_n"))


def _summed(counted: DataFrame, label: str) -> DataFrame:
    return counted.groupBy(label).agg(F.sum("job_count").cast("long").alias("job_count"))


def jobs_by_company(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    return (_counted(w, w.companies, "company_id", f).select("company_name", "job_count")
            .orderBy(F.desc("job_count"), F.asc_nulls_last("company_name")))


def jobs_by_location(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    return (_counted(w, w.locations, "location_id", f).select("city", "remote_status", "job_count")
            .orderBy(F.desc("job_count"), "city", "remote_status"))


def jobs_by_sector(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    return (_counted(w, w.sectors, "sector_id", f).select("sector", "job_count")
            .orderBy(F.desc("job_count"), "sector"))


def jobs_by_job_type(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    return (_counted(w, w.job_types, "job_type_id", f).select("job_type", "job_count")
            .orderBy(F.desc("job_count"), "job_type"))


def jobs_by_remote_status(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    return (_summed(_counted(w, w.locations, "location_id", f), "remote_status")
            .orderBy(F.desc("job_count"), "remote_status"))


def jobs_over_time(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    per_date = _summed(_counted(w, w.job_conditions, "condition_id", f), "scrapping_date")
    return (per_date.orderBy(F.asc_nulls_first("scrapping_date"))
            .select(F.date_format("scrapping_date", "yyyy-MM-dd").alias("scrapping_date"), "job_count"))


def jobs_by_promotion(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    return (_summed(_counted(w, w.job_conditions, "condition_id", f), "promoted_status")
            .orderBy(F.desc("job_count"), "promoted_status"))


def jobs_by_easy_apply(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    return (_summed(_counted(w, w.job_conditions, "condition_id", f), "easy_apply_status")
            .orderBy(F.desc("job_count"), "easy_apply_status"))


def jobs_by_company_size(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    return (_summed(_counted(w, w.companies, "company_id", f), "company_size")
            .orderBy(F.desc("job_count"), "company_size"))


def _averaged(w: Warehouse, label: str, f: Filters) -> DataFrame:
    return (w.job_listings.groupBy(label)
            .agg(F.avg(F.when(f.predicate(), F.col("applicants"))).cast("double").alias("avg_applicants")))


def avg_applicants_by_job_type(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    return _averaged(w, "job_type", f).orderBy(F.desc_nulls_first("avg_applicants"), "job_type")


def avg_applicants_by_sector(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    return _averaged(w, "sector", f).orderBy(F.asc_nulls_last("avg_applicants"), "sector")


def sector_intensity(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Each sector's average over the largest sector average, to two decimals.
    The window spans the one-row-per-sector result, never the facts."""
    avg = _averaged(w, "sector", f)
    top = F.max("avg_applicants").over(Window.partitionBy())
    ratio = F.floor(F.lit(100.0) * F.col("avg_applicants") / top + F.lit(0.5)) / F.lit(100.0)
    return (avg.withColumn("intensity", F.when(top.isNotNull() & (top != 0), ratio).cast("double"))
            .orderBy(F.asc_nulls_last("avg_applicants"), "sector"))


def headline_totals(w: Warehouse) -> DataFrame:
    """Four row counts in one aggregation over the tagged union of tables."""
    tagged = (w.job_listings.select(F.lit(0).alias("_t"))
              .unionAll(w.companies.select(F.lit(1).alias("_t")))
              .unionAll(w.locations.select(F.lit(2).alias("_t")))
              .unionAll(w.job_types.select(F.lit(3).alias("_t"))))
    names = ["total_job_listings", "total_companies", "total_locations", "total_job_types"]
    return tagged.agg(*[F.count_if(F.col("_t") == i).cast("long").alias(n) for i, n in enumerate(names)])


def filter_options(w: Warehouse) -> DataFrame:
    return (w.companies.select(F.lit("company").alias("facet"), F.col("company_name").alias("option_value"))
            .unionAll(w.job_types.select(F.lit("job_type"), F.col("job_type")))
            .unionAll(w.locations.select(F.lit("location"), F.col("city"))))


def distinct_cities(w: Warehouse) -> DataFrame:
    return w.locations.select("city").distinct()


def top_companies(w: Warehouse, date_range: str | None = None, n: int = 10) -> DataFrame:
    """The n companies with most listings in the date range.  Ordering then
    limiting is planned as a single top-k (TakeOrderedAndProject); the place
    number is assigned over those n rows only."""
    order = [F.desc("job_count"), F.asc_nulls_last("company_name")]
    top = (_counted(w, w.companies, "company_id", Filters(date_range=date_range))
           .select("company_name", "job_count").orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("place"), "company_name", "job_count")


def listings_by_applicants(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    return (w.job_listings.filter(f.predicate()).select("source_job_id", "job_title", "applicants")
            .orderBy(F.desc("applicants"), "source_job_id"))


def applicants_vs_experience(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    return w.job_listings.filter(f.predicate()).select("years_experience", "applicants")


GROUPED = ["company_id", "location_id", "sector_id", "job_type_id", "condition_id", "job_type", "sector"]


def fact_rollup(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """All per-key fact aggregates the dashboard needs, in one pass over the
    facts: grouping sets on each foreign key (filtered counts, and counts under
    the date filter alone) and on the job-type and sector labels (filtered
    applicant sums and counts).  ``g_<col> == 0`` marks the rows of a set."""
    pred, dates = f.predicate(), f.dates_only().predicate()
    applicants = F.when(pred, F.col("applicants"))
    return w.job_listings.groupingSets([[c] for c in GROUPED], *GROUPED).agg(
        F.count_if(pred).alias("n"), F.count_if(dates).alias("n_dates"),
        F.sum(applicants).alias("s"), F.count(applicants).alias("c"),
        *[F.grouping(c).alias(f"g_{c}") for c in GROUPED])


def report_bundle(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Every dashboard dataset under one set of filters as one long table of
    (report, label, metric_value).

    The facts are aggregated once (:func:`fact_rollup`, checkpointed); each
    dataset is a small join of a dimension with its slice of that aggregate."""
    # the rollup is small (one row per key); materialising it lets every branch read it
    ensure_checkpoint_dir(w.job_listings.sparkSession)
    rollup = fact_rollup(w, f).checkpoint(eager=True)

    def by_key(dim: DataFrame, id_col: str, metric: str = "n") -> DataFrame:
        part = rollup.filter(F.col(f"g_{id_col}") == 0).select(id_col, F.col(metric).alias("_n"))
        return (dim.join(part, id_col, "left")
                .withColumn("job_count", F.coalesce(F.col("_n"), F.lit(0)).cast("long")).drop("_n"))

    def by_label(label: str) -> DataFrame:
        part = rollup.filter(F.col(f"g_{label}") == 0)
        return part.select(label, F.try_divide(F.col("s"), F.col("c")).cast("double").alias("avg_applicants"))

    def part(name: str, df: DataFrame, label: Column, metric: str) -> DataFrame:
        return df.select(F.lit(name).alias("report"), label.cast("string").alias("label"),
                         F.col(metric).cast("double").alias("metric_value"))

    companies = by_key(w.companies, "company_id")
    locations = by_key(w.locations, "location_id")
    conditions = by_key(w.job_conditions, "condition_id")
    top_order = [F.desc("job_count"), F.asc_nulls_last("company_name")]
    top = by_key(w.companies, "company_id", "n_dates").orderBy(*top_order).limit(10)
    parts = [
        part("jobs_by_company", companies, F.col("company_name"), "job_count"),
        part("jobs_by_location", locations, F.concat_ws(" | ", F.col("city"), F.col("remote_status")), "job_count"),
        part("jobs_by_sector", by_key(w.sectors, "sector_id"), F.col("sector"), "job_count"),
        part("jobs_by_job_type", by_key(w.job_types, "job_type_id"), F.col("job_type"), "job_count"),
        part("jobs_by_remote_status", _summed(locations, "remote_status"), F.col("remote_status"), "job_count"),
        part("jobs_over_time", _summed(conditions, "scrapping_date"),
             F.date_format("scrapping_date", "yyyy-MM-dd"), "job_count"),
        part("jobs_by_promotion", _summed(conditions, "promoted_status"), F.col("promoted_status"), "job_count"),
        part("jobs_by_easy_apply", _summed(conditions, "easy_apply_status"), F.col("easy_apply_status"), "job_count"),
        part("jobs_by_company_size", _summed(companies, "company_size"), F.col("company_size"), "job_count"),
        part("avg_applicants_by_job_type", by_label("job_type"), F.col("job_type"), "avg_applicants"),
        part("avg_applicants_by_sector", by_label("sector"), F.col("sector"), "avg_applicants"),
        part("top_companies", top, F.col("company_name"), "job_count"),
    ]
    totals = headline_totals(w)
    stacked = totals.select(F.expr(
        "stack(4, 'total_job_listings', total_job_listings, 'total_companies', total_companies, "
        "'total_locations', total_locations, 'total_job_types', total_job_types) as (label, value)"))
    parts.append(stacked.select(F.lit("headline_totals").alias("report"), "label",
                                F.col("value").cast("double").alias("metric_value")))
    return reduce(DataFrame.unionAll, parts)
