"""Batch jobs over a data folder.  Each takes ``(spark, folder)``, reads the
folder's tables and returns the result DataFrame lazily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import analytics as AN
from hirelake.operators import approx as AP
from hirelake.operators import cleaning
from hirelake.operators import employers as EM
from hirelake.operators import extraction as EX
from hirelake.operators import graph as GR
from hirelake.operators import learning as ML
from hirelake.operators import openings as OP
from hirelake.operators import promotion as PR
from hirelake.operators import reconciliation as RC
from hirelake.operators import search as SE
from hirelake.operators import sharing as SH
from hirelake.operators import similarity as SM
from hirelake.operators import skills as SK
from hirelake.operators.warehouse import FACT_OUTPUT, DIMENSIONS, distinct_listings as _distinct
from hirelake.plans import charts as CH
from hirelake.plans import loads as LD
from hirelake.plans import reports as R
from hirelake.plans import serving as SV
from hirelake.plans import tables as TB
from hirelake.schemas import CLEAN_FIELDS, PAYLOAD_COLUMNS
from hirelake.session import checkpoint_root, ensure_checkpoint_dir, scratch_path, staged
from hirelake.sources import batch_files as BF
from hirelake.sources import lake as LK
from hirelake.sources import pages as PG

# --------------------------------------------------------------------------- parsing and cleaning


def flat_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Five JSON payloads per record parsed into 18 named, space-trimmed fields."""
    return cleaning.distinct_records(cleaning.flat_postings(TB.raw_postings(spark, folder)))


def posting_stats_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Employer, location, repost flag, age and applicants from the stats line."""
    return cleaning.distinct_records(cleaning.posting_stats_fields(TB.raw_postings(spark, folder)))


def posting_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Required years of experience mined from the description."""
    return cleaning.distinct_records(cleaning.posting_experience(TB.raw_postings(spark, folder)))


def posting_city(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised city from the stats-line location."""
    return cleaning.distinct_records(cleaning.posting_city(TB.raw_postings(spark, folder)))


def posting_skill_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Skill lists without a leading conjunction word or empty items."""
    return cleaning.distinct_records(cleaning.posting_skill_lists(TB.raw_postings(spark, folder)))


def posting_skill_lists_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The original dashboard's skill lists, defects included."""
    return cleaning.distinct_records(cleaning.posting_skill_lists(TB.raw_postings(spark, folder), legacy=True))


def hirer_title_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Hirer titles reduced to lower-case ASCII letters, digits and whitespace."""
    return cleaning.distinct_records(cleaning.hirer_title_clean(TB.raw_postings(spark, folder)))


def clean_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The 21-column clean posting of every distinct raw record."""
    return cleaning.distinct_records(cleaning.clean_postings(TB.raw_postings(spark, folder)))


def validate_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Status and first failing check of every distinct raw record; failing
    records and their payloads go to a quarantine table."""
    ensure_checkpoint_dir(spark)
    checked = cleaning.validate_raw_records(TB.distinct_raw(spark, folder))
    bad = F.col("status") == "quarantined"
    # one validation pass: payloads are kept only for quarantined records
    slim = checked.select("batch_id", "record_pos", "job_category", "status", "reason",
                          *[F.when(bad, F.col(c)).alias(c) for c in PAYLOAD_COLUMNS]).checkpoint()
    slim.filter(bad).write.parquet(scratch_path(spark, "quarantine-records"))
    return slim.select("batch_id", "record_pos", "job_category", "status", "reason")


def payload_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Extraction failures per category and capture date."""
    return cleaning.payload_failure_summary(TB.raw_postings(spark, folder))


# --------------------------------------------------------------------------- dimensional model


def _dimension(spark: SparkSession, folder: str, table: str, columns: list[str]) -> DataFrame:
    spec = DIMENSIONS[table]
    # Copies of a record cannot change distinct keys or first-seen values.
    fields = [c for c in columns if c in CLEAN_FIELDS]
    return spec.incoming(cleaning.clean_with_lineage(TB.raw_postings(spark, folder), copies=True, fields=fields)).select(*columns)


def dim_companies(spark: SparkSession, folder: str) -> DataFrame:
    """One row per company name with its first-seen size band."""
    return _dimension(spark, folder, "companies", ["company_name", "company_size", "first_seen_ts"])


def dim_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (city, remote status) pairs; a blank status reads 'Unknown'."""
    return _dimension(spark, folder, "locations", ["city", "remote_status"])


def dim_hirers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (hiring-team name, cleaned title) pairs."""
    return _dimension(spark, folder, "hirers", ["hiring_team_name", "hirer_job_title"])


def dim_job_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty job types."""
    return _dimension(spark, folder, "job_types", ["job_type"])


def dim_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty sectors."""
    return _dimension(spark, folder, "sectors", ["sector"])


def dim_expertise(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty expertise strings, kept unsplit."""
    return _dimension(spark, folder, "expertise", ["expertise"])


def dim_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per description with the skills list first seen with it."""
    return _dimension(spark, folder, "job_descriptions", ["job_description", "list_of_skills"])


def dim_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct promotion, application, repost, age and capture-date rows."""
    return _dimension(spark, folder, "job_conditions",
                      ["promoted_status", "easy_apply_status", "is_reposted", "time_posted", "scrapping_date"])


def distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct observations: the grain of the fact table."""
    return _distinct(TB.clean_lineage(spark, folder)).select(*CLEAN_FIELDS, "first_batch_id", "copies")


def fact_job_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One fact per distinct observation with the attributes of its links."""
    return TB.warehouse(spark, folder).job_listings.select(*FACT_OUTPUT)


def fact_job_listings_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy fact load: partial-key lookups and the 100000 placeholder."""
    return TB.warehouse(spark, folder, legacy=True).job_listings.select(*FACT_OUTPUT)


# --------------------------------------------------------------------------- reports (no filters)


def jobs_by_company(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Listings per company row, every company kept (0 when none)."""
    return R.jobs_by_company(TB.warehouse(spark, folder), filters)


def jobs_by_location(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Listings per (city, remote status) row, zero-filled."""
    return R.jobs_by_location(TB.warehouse(spark, folder), filters)


def jobs_by_sector(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Listings per sector, zero-filled."""
    return R.jobs_by_sector(TB.warehouse(spark, folder), filters)


def jobs_by_job_type(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Listings per job type, zero-filled."""
    return R.jobs_by_job_type(TB.warehouse(spark, folder), filters)


def jobs_by_remote_status(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Listings per remote status through the locations."""
    return R.jobs_by_remote_status(TB.warehouse(spark, folder), filters)


def jobs_over_time(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Listings per capture date known to the conditions, ascending."""
    return R.jobs_over_time(TB.warehouse(spark, folder), filters)


def jobs_by_promotion(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Listings by promoted status through the conditions."""
    return R.jobs_by_promotion(TB.warehouse(spark, folder), filters)


def jobs_by_easy_apply(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Listings by easy-apply status through the conditions."""
    return R.jobs_by_easy_apply(TB.warehouse(spark, folder), filters)


def jobs_by_company_size(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Listings per first-seen company size band."""
    return R.jobs_by_company_size(TB.warehouse(spark, folder), filters)


def avg_applicants_by_job_type(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Average applicants per job type, listings without one as a NULL group."""
    return R.avg_applicants_by_job_type(TB.warehouse(spark, folder), filters)


def avg_applicants_by_sector(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Average applicants per sector, lowest first, NULL group included."""
    return R.avg_applicants_by_sector(TB.warehouse(spark, folder), filters)


def sector_intensity(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Each sector's average applicants over the largest sector average."""
    return R.sector_intensity(TB.warehouse(spark, folder), filters)


def headline_totals(spark, folder):
    """Row counts of listings, companies, locations and job types."""
    return R.headline_totals(TB.warehouse(spark, folder))


def filter_options(spark, folder):
    """Values offered by the company, job-type and location pickers."""
    return R.filter_options(TB.warehouse(spark, folder))


def distinct_cities(spark, folder):
    """Each city of the locations dimension once."""
    return R.distinct_cities(TB.warehouse(spark, folder))


def top_companies(spark, folder, date_range: str | None = None):
    """The ten companies with most listings, optionally within a date range."""
    return R.top_companies(TB.warehouse(spark, folder), date_range)


def listings_by_applicants(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Every listing with its source id and applicant count, most applicants first."""
    return R.listings_by_applicants(TB.warehouse(spark, folder), filters)


def applicants_vs_experience(spark, folder, filters: R.Filters = R.NO_FILTERS):
    """Experience and applicant count of every listing, for a scatter view."""
    return R.applicants_vs_experience(TB.warehouse(spark, folder), filters)


def dashboard_report_bundle(spark, folder):
    """Every dashboard dataset as one long (report, label, value) table."""
    return R.report_bundle(TB.warehouse(spark, folder, materialize=True))


def dashboard_report_bundle_compat(spark, folder):
    """The bundle over the legacy fact load."""
    return R.report_bundle(TB.warehouse(spark, folder, legacy=True, materialize=True))


# --------------------------------------------------------------------------- job-level analytics

JOB_FIELDS = ["jobID", "applicants"]


def _records(spark, folder, fields: list[str], extra: list[str] | None = None):
    """The distinct records as clean postings with the named fields, the job id and the applicants."""
    records = TB.raw_postings(spark, folder)
    keep = cleaning.LINEAGE
    if extra:
        records = cleaning.with_details_flag(records)
        keep = keep + extra
    return AN.job_records(cleaning.distinct_records(cleaning.clean_postings(records, keep, fields=[*JOB_FIELDS, *fields])))


def _captures(spark, folder, fields: list[str]):
    """As ``_records``, but repeated landings stay: for results that they cannot change, without a shuffle."""
    return AN.job_records(cleaning.clean_with_lineage(TB.raw_postings(spark, folder), copies=True, fields=[*JOB_FIELDS, *fields]))


def current_posting_state(spark, folder):
    """Upsert every job's latest captured state into a fresh current-postings
    table and read it back."""
    path = scratch_path(spark, "current-postings")
    AN.upsert_current_state(None, AN.current_state_rows(_records(spark, folder, ["company_name", "job_title", "city", "is_reposted"]))).write.parquet(path)
    return spark.read.parquet(path).drop("_order")


def posting_lifespan(spark, folder):
    """First and last capture, days seen, captures, peak applicants, reposting per job."""
    return AN.posting_lifespan(_records(spark, folder, ["is_reposted"]))


def posting_history_versions(spark, folder):
    """Merge every record into a fresh version history and read it back."""
    path = scratch_path(spark, "posting-history")
    AN.merge_history(None, _records(spark, folder, AN.TRACKED, ["details_present"])).write.parquet(path)
    return spark.read.parquet(path)


def skill_demand_by_sector(spark, folder):
    """Distinct jobs per (sector, skill) and the skill's rank in the sector."""
    return AN.skill_demand_by_sector(_records(spark, folder, ["sector", "list_of_skills"]))


def skill_demand_by_week(spark, folder):
    """Distinct jobs and captures listing each skill per calendar week."""
    return AN.skill_demand_by_week(_records(spark, folder, ["list_of_skills"]))


def company_weekly_trend(spark, folder):
    """Weekly distinct jobs per employer and the change from the previous week."""
    return AN.company_weekly_trend(_records(spark, folder, ["company_name"]))


def city_demand_trend(spark, folder):
    """Weekly distinct jobs per city and the change from the previous week."""
    return AN.city_demand_trend(_records(spark, folder, ["city"]))


def repost_rate_by_company(spark, folder):
    """Share of each employer's jobs ever shown as reposted."""
    return AN.repost_rate_by_company(_records(spark, folder, ["company_name", "is_reposted"]))


def experience_by_sector(spark, folder):
    """Jobs, jobs stating experience, mean and median years per sector."""
    return AN.experience_by_sector(_records(spark, folder, ["sector", "years_experience"]))


def applicants_rank_in_sector(spark, folder):
    """Each job's competition rank by latest applicant count within its sector."""
    return AN.applicants_rank_in_sector(_records(spark, folder, ["sector"]))


def hirer_activity(spark, folder):
    """Jobs, employers and active period per named hiring-team member."""
    return AN.hirer_activity(_records(spark, folder, ["hiring_team_name", "company_name"]))


def city_remote_mix(spark, folder):
    """Distinct jobs per city by remote status, in one wide row."""
    return AN.city_remote_mix(_records(spark, folder, ["city", "remote_status"]))


def company_size_conflicts(spark, folder):
    """Employers shown with several size bands, with the band kept."""
    return AN.company_size_conflicts(_records(spark, folder, ["company_name", "company_size"]))


def applicant_growth_by_job(spark, folder):
    """Applicant counts at each job's first and last capture."""
    return AN.applicant_growth_by_job(_records(spark, folder, []))


def postings_rollup_category_week(spark, folder):
    """Records and jobs per category and week, with subtotals and a total."""
    return AN.postings_rollup_category_week(_records(spark, folder, []))


def new_vs_returning_jobs_per_day(spark, folder):
    """New, returning and cumulative jobs per capture day."""
    return AN.new_vs_returning_jobs_per_day(_records(spark, folder, []))


def duplicate_capture_report(spark, folder):
    """Repeated rows and repeated captures per capture day."""
    return AN.duplicate_capture_report(TB.raw_postings(spark, folder))


def batch_ingest_audit(spark, folder):
    """Size, repeated landings, delay and failures of each landed batch."""
    return AN.batch_ingest_audit(TB.raw_postings(spark, folder))


def category_batch_coverage(spark, folder):
    """Collection volume and idle days of every configured category."""
    return AN.category_batch_coverage(TB.raw_postings(spark, folder), TB.read_table(spark, folder, "search_categories"))


def resolve_employers(spark, folder):
    """One stable id per employer across the spellings of its name, in a fresh register."""
    return EM.resolve_employers(_records(spark, folder, ["company_name"]), scratch_path(spark, "employer-register"))


def skill_cooccurrence(spark, folder):
    """Skills listed together on distinct jobs, with lift."""
    return SK.skill_cooccurrence(_captures(spark, folder, ["list_of_skills"]))


def similar_jobs(spark, folder):
    """For each job the ten others that ask for the most similar skills."""
    return SK.similar_jobs(_captures(spark, folder, ["list_of_skills"]))


def skill_demand_forecast(spark, folder):
    """Jobs that will list each skill in the next four weeks, with a backtest."""
    return SK.skill_demand_forecast(_captures(spark, folder, ["list_of_skills"]))


def hirer_response_load(spark, folder):
    """Open jobs per named hiring-team member and week, with the member's rank."""
    return OP.hirer_response_load(_captures(spark, folder, ["hiring_team_name"]))


def time_to_close_by_sector(spark, folder):
    """Share of each sector's jobs still advertised after a number of days."""
    return OP.time_to_close_by_sector(_captures(spark, folder, ["sector"]))


def vacancy_flow_by_week(spark, folder):
    """Vacancies opened, closed and still open per sector and week; quick reposts continue a vacancy."""
    records = staged(_captures(spark, folder, ["sector", "company_name", "job_title", "city", "job_description"]), "captures")
    return OP.vacancy_flow_by_week(records, GR.repost_clusters(records))


def promotion_effect(spark, folder):
    """Applicants that promoted and easy-apply jobs draw beyond comparable jobs."""
    columns = ["promoted_status", "easy_apply_status", "sector", "job_type", "time_posted"]
    return PR.promotion_effect(AN.latest_per_job(_captures(spark, folder, columns), [*columns, "applicant_count"]))


def search_relevance(spark, folder):
    """How well every job's text fits the keywords of each search category."""
    records = _captures(spark, folder, ["job_title", "job_description"])
    jobs = AN.latest_per_job(records, ["job_title", "job_description"])
    return SE.search_relevance(TB.read_table(spark, folder, "search_categories"), jobs, AN.identified(_captures(spark, folder, [])))


def unlisted_skills(spark, folder):
    """Known skills that a job's description names but its skill list lacks."""
    return SE.unlisted_skills(_captures(spark, folder, ["list_of_skills", "job_description"]))


def shareable_postings(spark, folder):
    """One record per job without the names of hiring-team members.  The key behind
    hirer_ref stays in the shared checkpoint folder."""
    key = SH.stored_key(spark, f"{checkpoint_root(spark).rstrip('/')}/hirelake/keys/hirers")
    records = _captures(spark, folder, [*SH.TEXTS, "hiring_team_name"])
    jobs = AN.latest_per_job(records, [*SH.TEXTS, "hiring_team_name"])
    return SH.shareable_postings(jobs, _captures(spark, folder, ["hiring_team_name"]), key)


# --------------------------------------------------------------------------- approximate aggregates

def approx_distinct_companies_by_sector(spark, folder):
    """Estimated distinct employers per sector (HyperLogLog)."""
    return AP.approx_distinct_companies_by_sector(_records(spark, folder, ["sector", "company_name"]))


def approx_distinct_jobs_per_day(spark, folder):
    """Estimated distinct jobs per category and capture day (HyperLogLog)."""
    return AP.approx_distinct_jobs_per_day(_records(spark, folder, []))


def approx_applicant_quantiles(spark, folder):
    """Approximate applicant percentiles per job type over distinct observations."""
    return AP.approx_applicant_quantiles(TB.warehouse(spark, folder).job_listings)


def approx_top_skills(spark, folder):
    """The most requested skills by an approximate one-pass count."""
    return AP.approx_top_skills(_records(spark, folder, ["list_of_skills"]))


# --------------------------------------------------------------------------- serving, lake zones and loads

def serve_dashboard_requests(spark, folder):
    """Validate each dashboard request and answer the valid ones."""
    answers, quarantine = SV.serve_requests(TB.warehouse(spark, folder),
                                            TB.read_table(spark, folder, "dashboard_requests"))
    quarantine.write.parquet(scratch_path(spark, "quarantine-requests"))
    return answers


def serve_dashboard_charts(spark, folder):
    """Every dashboard chart of every valid request, equal requests computed once."""
    return CH.serve_charts(TB.warehouse(spark, folder), TB.read_table(spark, folder, "dashboard_requests"))


def decode_batch_files(spark, folder):
    """One raw record per array element of each readable legacy batch file."""
    records, rejects, _ = BF.decode_batch_files(TB.read_table(spark, folder, "batch_files"))
    rejects.write.parquet(scratch_path(spark, "rejected-files"))
    return records


def land_raw_zone(spark, folder):
    """Land the distinct raw records in a fresh raw zone and read them back."""
    path = scratch_path(spark, "raw-zone")
    LK.write_raw_zone(TB.raw_postings(spark, folder), path)
    return LK.read_raw_zone(spark, path)


def process_raw_to_processed_zone(spark, folder):
    """Clean all raw records into a fresh processed zone and read it back."""
    path = scratch_path(spark, "processed-zone")
    LK.write_processed_zone(TB.raw_postings(spark, folder), path)
    return LK.read_processed_zone(spark, path)


def load_raw_postings_to_warehouse(spark, folder):
    """Load every raw batch into a fresh warehouse; table row counts."""
    return LD.load_records(spark, TB.raw_postings(spark, folder), scratch_path(spark, "warehouse"))


def load_batch_files_to_warehouse(spark, folder):
    """Decode and load the legacy batch files into a fresh warehouse."""
    return LD.load_batch_files(spark, TB.read_table(spark, folder, "batch_files"), scratch_path(spark, "warehouse"))


def reconcile_posting_sources(spark, folder):
    """What stored pages, batch files and the raw zone know of each job."""
    records, _, _ = BF.decode_batch_files(TB.read_table(spark, folder, "batch_files"))
    return RC.reconcile_posting_sources(TB.read_table(spark, folder, "job_pages"), BF.as_raw_records(records), TB.raw_postings(spark, folder))


# --------------------------------------------------------------------------- stored result pages

def extraction_drift_report(spark, folder):
    """Fields read from stored pages against the raw records of the same jobs, week by week."""
    return RC.extraction_drift(_page_parts(spark, folder), _captures(spark, folder, RC.COMPARED))


def _page_parts(spark, folder):
    pages = TB.read_table(spark, folder, "job_pages")
    return PG.dom_pass(pages, keep=["page_id", "url", "captured_at", "job_category", "card_index"])


def empty_result_pages(spark, folder):
    """Stored pages that report no matching jobs."""
    return EX.empty_result_pages(_page_parts(spark, folder))


def page_job_cards(spark, folder):
    """Every job card of every stored page with its fields and flags."""
    return EX.page_job_cards(_page_parts(spark, folder))


def page_card_titles(spark, folder):
    """Titles from pages in the title-only card layout."""
    return EX.page_card_titles(_page_parts(spark, folder))


def page_job_ids(spark, folder):
    """The opened posting's id from each page URL."""
    return EX.page_job_ids(TB.read_table(spark, folder, "job_pages"))


def page_hirers(spark, folder):
    """The hiring-team member shown on each opened posting."""
    return EX.page_hirers(_page_parts(spark, folder))


def page_insights(spark, folder):
    """The opened posting's insight items, classified."""
    return EX.page_insights(_page_parts(spark, folder))


def page_stats_and_skills(spark, folder):
    """The opened posting's stats line, capture date and matched skills."""
    return EX.page_stats_and_skills(_page_parts(spark, folder))


def page_descriptions(spark, folder):
    """The opened posting's description text."""
    return EX.page_descriptions(_page_parts(spark, folder))


def extract_pages_to_raw_zone(spark, folder):
    """Raw records extracted from the stored pages, landed in a fresh raw zone
    and read back."""
    path = scratch_path(spark, "page-raw-zone")
    LK.write_page_zone(EX.raw_records(_page_parts(spark, folder)), path)
    return LK.read_raw_zone(spark, path)


# --------------------------------------------------------------------------- graphs and similarity

def repost_clusters(spark, folder):
    """Clusters of job ids linked by shared descriptions or role, transitively."""
    return GR.repost_clusters(_records(spark, folder, ["company_name", "job_title", "city", "job_description"]))


def employer_hirer_components(spark, folder):
    """Employers connected through shared named hiring-team members."""
    return GR.employer_hirer_components(_records(spark, folder, ["company_name", "hiring_team_name"]))


def near_duplicate_descriptions(spark, folder):
    """Pairs of jobs whose latest descriptions are near copies."""
    latest = AN.latest_per_job(_records(spark, folder, ["job_description"]), ["job_description"])
    return SM.near_duplicate_descriptions(latest)


# --------------------------------------------------------------------------- models

_LATEST = ["job_title", "job_description", "job_type", "sector", "company_name", "company_size", "city",
           "expertise", "years_experience", "time_posted", "applicant_count", "promoted_status",
           "easy_apply_status", "is_reposted"]


def _latest(spark, folder, columns=_LATEST):
    """Each job's latest record, written once: fitting a model reads it many times."""
    records = _captures(spark, folder, [c for c in columns if c in CLEAN_FIELDS])
    return staged(AN.latest_per_job(records, columns), "latest-jobs")


def job_type_classifier(spark, folder):
    """Predicted job type for every job, trained without the held-out jobs."""
    return ML.job_type_classifier(_latest(spark, folder, ["job_title", "job_description", "job_type"]))


def sector_classifier(spark, folder):
    """Predicted sector for every job, trained without the held-out jobs."""
    return ML.sector_classifier(_latest(spark, folder, ["sector", "company_name", "company_size", "city", "job_title", "job_description", "expertise"]))


def applicants_regression(spark, folder):
    """Predicted applicant count for every job from its attributes."""
    return ML.applicants_regression(_latest(spark, folder))


def description_topic_clusters(spark, folder):
    """Topic cluster of every job's latest description."""
    return ML.description_topic_clusters(_latest(spark, folder, ["job_description"]))
