"""Job-level and collection-level analytics over clean postings.

Conventions
-----------
* Input is clean postings of the distinct records with lineage columns
  (:func:`hirelake.operators.cleaning.clean_with_lineage`), extended by
  :func:`job_records` with ``job_id``, ``applicant_count`` and
  ``capture_date``.
* "Latest" and "first" use the capture order ``(batch_ts, batch_id,
  record_pos)`` and are computed with ``max_by``/``min_by`` aggregates, which
  combine map-side, so no job's records are ever gathered into one buffer.
* Distinct counts are exact (``count(DISTINCT …)``); Spark plans them as an
  expand plus two hash aggregates.
* Ranks are computed on aggregated tables (one row per sector and value), not
  over raw rows, so a hot sector does not funnel its rows into one task.
"""

from __future__ import annotations

import sys
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions import json as J
from hirelake.functions import text as X
from hirelake.operators import cleaning
from hirelake.schemas import CLEAN_FIELDS
from hirelake.session import ship_by_value


def capture_order() -> Column:
    return F.struct("batch_ts", "batch_id", "record_pos")


def job_records(clean: DataFrame) -> DataFrame:
    """Clean postings with job_id, applicant_count, capture_date, week_start."""
    return clean.withColumns({
        "job_id": X.digits_to_long("jobID"),
        "applicant_count": X.applicant_count("applicants"),
        "capture_date": X.utc_date("batch_ts"),
    }).withColumn("week_start", X.monday_of("capture_date"))


def identified(records: DataFrame) -> DataFrame:
    return records.filter(F.col("job_id").isNotNull())


def _nonblank(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def latest_per_job(records: DataFrame, columns: list[str]) -> DataFrame:
    """Each identified job's latest record (in capture order), as columns."""
    value = F.struct(*columns)
    return (identified(records).groupBy("job_id")
            .agg(F.max_by(value, capture_order()).alias("_v"), F.count(F.lit(1)).alias("captures"))
            .select("job_id", *[F.col("_v")[c].alias(c) for c in columns], "captures"))


CURRENT_STATE = ["last_seen_ts", "company_name", "job_title", "city", "applicant_count", "is_reposted"]


def current_state_rows(records: DataFrame) -> DataFrame:
    """Per identified job of ``records``: its latest state, the capture order
    of that state (``_order``) and its number of captures."""
    ided = identified(records).withColumn("last_seen_ts", F.col("batch_ts"))
    agg = ided.groupBy("job_id").agg(
        F.max_by(F.struct(*CURRENT_STATE), capture_order()).alias("_s"),
        F.max(capture_order()).alias("_order"), F.count(F.lit(1)).alias("captures"))
    return agg.select("job_id", *[F.col(f"_s.{c}").alias(c) for c in CURRENT_STATE], "captures", "_order")


def upsert_current_state(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge job states into a current-state table: new jobs are inserted, a
    stored state is replaced only by a later capture, captures add up.  The
    inputs must cover disjoint records (the caller de-duplicates records)."""
    rows = incoming if current is None else current.unionByName(incoming)
    merged = rows.groupBy("job_id").agg(
        F.max_by(F.struct(*CURRENT_STATE), "_order").alias("_s"), F.max("_order").alias("_order"),
        F.sum("captures").cast("long").alias("captures"))
    return merged.select("job_id", *[F.col(f"_s.{c}").alias(c) for c in CURRENT_STATE], "captures", "_order")


def current_posting_state(records: DataFrame) -> DataFrame:
    return upsert_current_state(None, current_state_rows(records)).drop("_order")


def posting_lifespan(records: DataFrame) -> DataFrame:
    return (identified(records).groupBy("job_id").agg(
        F.min("capture_date").alias("first_seen"),
        F.max("capture_date").alias("last_seen"),
        F.count_distinct("capture_date").cast("int").alias("days_seen"),
        F.count(F.lit(1)).alias("captures"),
        F.max("applicant_count").alias("max_applicants"),
        F.bool_or(F.col("is_reposted") == "Yes").alias("ever_reposted"),
    ))


TRACKED = ["job_title", "company_name", "company_size", "sector", "remote_status", "job_type"]


def _versions(points: DataFrame) -> DataFrame:
    """Versions from time-ordered points (job_id, _order, batch_ts, tracked
    tuple): a version starts at a job's first point and wherever the tuple
    differs from the previous point's.  Points are ordered within one job only
    (a window partitioned by job id); one job's captures are a small group."""
    w = Window.partitionBy("job_id").orderBy("_order")
    tup = F.struct(*TRACKED)
    marked = points.withColumn("_prev", F.lag(tup).over(w)).withColumn("_row", F.row_number().over(w))
    starts = marked.filter((F.col("_row") == 1) | ~F.col("_prev").eqNullSafe(tup))
    versions = starts.withColumn("valid_to", F.lead("batch_ts").over(w))
    return versions.select(
        "job_id", F.col("batch_ts").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), *TRACKED)


def _history_points(records: DataFrame) -> DataFrame:
    rows = identified(records).filter(F.col("details_present"))
    return rows.select("job_id", capture_order().alias("_order"), "batch_ts", *TRACKED)


def posting_history_versions(records: DataFrame) -> DataFrame:
    """Type-2 history of the tracked tuple per job."""
    return _versions(_history_points(records))


def merge_history(history: DataFrame | None, new: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge new records into a stored history.

    Jobs without new records keep their versions.  The others are rebuilt from
    all their records, ``stored`` being those of earlier merges: a late capture
    may split a version, which the version starts alone cannot show.  A history
    without ``stored`` is an error.  Any split and order of batches gives the
    history of all records at once."""
    if history is not None and stored is None:
        raise ValueError("merging into a history needs the records of earlier merges (stored)")
    points = _history_points(new)
    if history is None:
        return _versions(points.dropDuplicates(["job_id", "_order"]))
    touched = points.select("job_id").distinct()
    known = _history_points(stored).join(touched, "job_id", "left_semi")
    rebuilt = _versions(points.unionByName(known).dropDuplicates(["job_id", "_order"]))
    return history.join(touched, "job_id", "left_anti").unionByName(rebuilt)


def _skill_rows(records: DataFrame) -> DataFrame:
    return records.withColumn("skill", F.explode(F.array_distinct("list_of_skills")))


def skill_demand_by_sector(records: DataFrame) -> DataFrame:
    pairs = (_skill_rows(identified(records).filter(_nonblank("sector")))
             .select("sector", "skill", "job_id").distinct())
    counts = pairs.groupBy("sector", "skill").agg(F.count(F.lit(1)).alias("jobs"))
    rank = F.rank().over(Window.partitionBy("sector").orderBy(F.desc("jobs")))
    return counts.withColumn("skill_rank", rank.cast("int"))


def skill_demand_by_week(records: DataFrame) -> DataFrame:
    rows = _skill_rows(records)
    return rows.groupBy("week_start", "skill").agg(
        F.count_distinct("job_id").alias("jobs"),
        F.count(F.lit(1)).alias("captures"),
    )


def weekly_trend(records: DataFrame, key: str) -> DataFrame:
    """Distinct jobs per (key, week) with the change from the calendar week
    seven days earlier (0 when that week had none).  Works on the weekly
    aggregate, so the previous week is a join of two small tables."""
    weekly = (identified(records).filter(_nonblank(key))
              .groupBy(key, "week_start").agg(F.count_distinct("job_id").alias("jobs")))
    prev = weekly.select(key, F.date_add("week_start", 7).alias("week_start"), F.col("jobs").alias("prev_week_jobs"))
    return (weekly.join(prev, [key, "week_start"], "left")
            .withColumn("prev_week_jobs", F.coalesce("prev_week_jobs", F.lit(0)).cast("long"))
            .withColumn("week_change", F.col("jobs") - F.col("prev_week_jobs")))


def company_weekly_trend(records: DataFrame) -> DataFrame:
    return weekly_trend(records, "company_name")


def city_demand_trend(records: DataFrame) -> DataFrame:
    """Weekly distinct jobs per normalised city, with the week-over-week change."""
    return weekly_trend(records, "city")


def repost_rate_by_company(records: DataFrame) -> DataFrame:
    rows = identified(records).filter(_nonblank("company_name"))
    agg = rows.groupBy("company_name").agg(
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct(F.when(F.col("is_reposted") == "Yes", F.col("job_id"))).alias("reposted_jobs"),
    )
    return agg.withColumn("repost_rate", F.try_divide(F.col("reposted_jobs"), F.col("jobs")).cast("double"))


def experience_by_sector(records: DataFrame) -> DataFrame:
    latest = latest_per_job(records, ["sector", "years_experience"])
    return latest.groupBy("sector").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("years_experience").alias("jobs_with_experience"),
        F.avg("years_experience").cast("double").alias("avg_years"),
        F.percentile("years_experience", 0.5).cast("double").alias("median_years"),
    )


def applicants_rank_in_sector(records: DataFrame) -> DataFrame:
    """Competition rank of each job's latest applicant count in its sector.

    The rank is 1 + jobs of the sector with a larger count.  It is computed on
    the (sector, count) histogram, which is bounded by sectors x distinct
    counts, and joined back; no window runs over the jobs themselves."""
    latest = latest_per_job(records, ["sector", "applicant_count"]).filter(_nonblank("sector"))
    hist = latest.groupBy("sector", "applicant_count").agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.partitionBy("sector").orderBy(F.desc("applicant_count")).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("sector")
    ranks = hist.select(
        "sector", "applicant_count",
        (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).cast("int").alias("sector_rank"),
        F.sum("_n").over(whole).cast("long").alias("sector_jobs"))
    return latest.join(ranks, ["sector", "applicant_count"]).select(
        "sector", "job_id", "applicant_count", "sector_rank", "sector_jobs")


def hirer_activity(records: DataFrame) -> DataFrame:
    rows = records.filter(~F.col("hiring_team_name").isin("", "Unknown", "Not Available"))
    return rows.groupBy("hiring_team_name").agg(
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct(F.when(_nonblank("company_name"), F.col("company_name"))).alias("companies"),
        F.min("capture_date").alias("first_seen"),
        F.max("capture_date").alias("last_seen"),
    )


def city_remote_mix(records: DataFrame) -> DataFrame:
    rows = identified(records).filter(_nonblank("city"))
    rs = F.col("remote_status")
    status = (F.when(rs == "Remote", "remote").when(rs == "On-site", "on_site")
              .when(rs == "Hybrid", "hybrid").otherwise("unknown"))
    pairs = rows.select("city", status.alias("_s"), "job_id").distinct()
    counts = pairs.groupBy("city").pivot("_s", ["remote", "on_site", "hybrid", "unknown"]).agg(
        F.count(F.lit(1)))
    totals = rows.groupBy("city").agg(F.count_distinct("job_id").alias("total"))
    return counts.join(totals, "city").select(
        "city", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                  for c in ("remote", "on_site", "hybrid", "unknown")], "total")


def company_size_conflicts(records: DataFrame) -> DataFrame:
    """Employers shown with two or more size bands.  Works on the (company,
    size) histogram, bounded by companies x size bands."""
    rows = records.filter(F.col("company_name").isNotNull() & F.col("company_size").isNotNull())
    order = F.struct("landed_at", "batch_ts", "batch_id", "record_pos")
    hist = rows.groupBy("company_name", "company_size").agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"))
    per = hist.groupBy("company_name").agg(
        F.sort_array(F.collect_list("company_size")).alias("sizes"),
        F.min_by("company_size", "_first").alias("first_size"),
        (F.sum("_n") - F.min_by("_n", "_first")).alias("other_size_records"),
    )
    return per.filter(F.size("sizes") >= 2)


def applicant_growth_by_job(records: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("applicant_count", "capture_date"), capture_order())
    last = F.max_by(F.struct("applicant_count", "capture_date"), capture_order())
    agg = identified(records).groupBy("job_id").agg(
        first.alias("_f"), last.alias("_l"), F.count(F.lit(1)).alias("captures"))
    return agg.filter(F.col("captures") >= 2).select(
        "job_id",
        F.col("_f.applicant_count").alias("first_count"),
        F.col("_l.applicant_count").alias("last_count"),
        (F.col("_l.applicant_count") - F.col("_f.applicant_count")).alias("growth"),
        F.datediff(F.col("_l.capture_date"), F.col("_f.capture_date")).alias("days"),
        "captures")


def postings_rollup_category_week(records: DataFrame) -> DataFrame:
    """Records and jobs per (category, week), per category and overall, in one
    rollup aggregation."""
    agg = records.rollup("job_category", "week_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("job_id").alias("jobs"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "category_week").when(F.col("_g") == 1, "category").otherwise("all")
    return agg.select(level.alias("rollup_level"), "job_category", "week_start", "records", "jobs")


def new_vs_returning_jobs_per_day(records: DataFrame) -> DataFrame:
    seen = identified(records).select("job_id", "capture_date").distinct()
    first = seen.groupBy("job_id").agg(F.min("capture_date").alias("_first"))
    tagged = seen.join(first, "job_id")
    daily = tagged.groupBy("capture_date").agg(
        F.count_if(F.col("capture_date") == F.col("_first")).alias("new_jobs"),
        F.count_if(F.col("capture_date") > F.col("_first")).alias("returning_jobs"))
    running = Window.orderBy("capture_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("capture_date", F.col("new_jobs").cast("long"), F.col("returning_jobs").cast("long"),
                        F.sum("new_jobs").over(running).cast("long").alias("cumulative_jobs"))


def duplicate_capture_report(raw: DataFrame) -> DataFrame:
    """Repeated rows and repeated captures per capture day."""
    records = cleaning.distinct_records_with_copies(raw)
    rows = job_records(cleaning.clean_postings(records, cleaning.LINEAGE + ["_copies"]))
    return rows.groupBy("capture_date").agg(
        F.sum("_copies").alias("landed_rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_distinct("job_id").alias("jobs"),
        (F.count("job_id") - F.count_distinct("job_id")).alias("repeat_captures"),
        F.count_distinct(F.struct(*CLEAN_FIELDS)).alias("observations"),
    )


def batch_ingest_audit(raw: DataFrame) -> DataFrame:
    """One row per landed batch: size, repeat landings, delay and failures."""
    insights_obj = F.coalesce(J.is_json_object("job_insights"), F.lit(False))
    parsed = J.parse("job_insights", "jobID string")
    has_error = J.has_error_key("job_insights")
    blank = insights_obj & ~has_error & (parsed["jobID"].isNull() | (parsed["jobID"] == ""))
    bad = (insights_obj & has_error) | ~F.coalesce(J.is_valid_json("job_insights"), F.lit(False))
    per_record = raw.withColumns({"_blank": blank, "_bad": bad}).groupBy("batch_id", "record_pos").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("job_category").alias("job_category"),
        F.first("batch_ts").alias("batch_ts"),
        F.first("landed_at").alias("landed_at"),
        F.first("_blank").alias("_blank"), F.first("_bad").alias("_bad"))
    per_batch = per_record.groupBy("batch_id").agg(
        F.first("job_category").alias("job_category"),
        F.min("batch_ts").alias("batch_ts"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("records"),
        F.sum("_rows").alias("landed_rows"),
        F.count_if("_blank").alias("blank_job_ids"),
        F.count_if("_bad").alias("insights_errors"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("batch_ts")) / F.lit(3_600_000_000.0)
    return per_batch.select(
        "batch_id", "job_category", "batch_ts", "landed_at", "records", "landed_rows",
        F.try_divide(F.col("landed_rows"), F.col("records")).cast("long").alias("landings"),
        delay.cast("double").alias("delay_hours"),
        F.col("blank_job_ids").cast("long"), F.col("insights_errors").cast("long"),
        (delay > 48).alias("late"))


def category_batch_coverage(raw: DataFrame, categories: DataFrame,
                            span_start: date = date(2024, 3, 1), span_end: date = date(2024, 6, 30)) -> DataFrame:
    """Collection volume of every configured category, plus categories seen
    only in the data; idle days count the span's dates without a batch."""
    day = X.utc_date("batch_ts")
    in_span = day.between(F.lit(span_start), F.lit(span_end))
    stats = raw.groupBy("job_category").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("batch_id", "record_pos").alias("records"),
        F.max("batch_ts").alias("last_capture_ts"),
        F.count_distinct(F.when(in_span, day)).alias("_active_days"))
    span_days = (span_end - span_start).days + 1
    joined = categories.select("job_category", "active").join(stats, "job_category", "full_outer")
    return joined.select(
        "job_category", "active",
        F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "last_capture_ts",
        (F.lit(span_days) - F.coalesce("_active_days", F.lit(0))).cast("int").alias("idle_days"))
