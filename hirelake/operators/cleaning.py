"""Raw records to flat and clean postings.

Payloads are parsed in the scan stage.  Copies of a landed record go afterwards, so
the one shuffle carries the few columns a job needs and no raw payloads.  Strict
parsing keeps Catalyst from pruning the payload schemas, so a job names the fields it
needs (``fields``) and only those are read from the JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions import json as J
from hirelake.functions import text as X
from hirelake.schemas import (
    CLEAN_FIELDS, CORRUPT, DESCRIPTION_PAYLOAD, DETAILS_PAYLOAD, FLAT_FIELDS,
    HIRER_PAYLOAD, INSIGHTS_PAYLOAD, SKILLS_PAYLOAD,
)

RECORD_KEY = ["batch_id", "record_pos"]
LINEAGE = ["batch_id", "record_pos", "job_category", "batch_ts", "landed_at"]
#: Clean columns that are derived from a flat column of another name.
DERIVED_FROM = {"years_experience": "job_description", "company": "stats", "is_reposted": "stats", "time_posted": "stats",
                "applicants": "stats", "city": "stats", "list_of_skills": "required_skills"}
#: Flat columns whose JSON key has another name.
JSON_KEYS = {"expertise": "skills", "other": "Other", "required_skills": "skills"}


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per (batch_id, record_pos).  Rows sharing that key are copies of
    one landed record, so any of them may stand for it."""
    return raw.dropDuplicates(RECORD_KEY)


def distinct_records_with_copies(raw: DataFrame) -> DataFrame:
    """Distinct records with ``_copies``, the number of landed rows for each,
    in one aggregation."""
    others = [c for c in raw.columns if c not in RECORD_KEY]
    return raw.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_copies"),
                                        *[F.first(c).alias(c) for c in others])


def with_details_flag(records: DataFrame) -> DataFrame:
    """Add ``details_present``: the card payload is a JSON object."""
    return records.withColumn("details_present", F.coalesce(J.is_json_object("details"), F.lit(False)))


def parse_payloads(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add the parsed payload structs _d, _h, _i, _s and _j: those that hold any of the
    flat ``fields`` (default: all), with these fields only."""
    wanted = {JSON_KEYS.get(f, f) for f in fields or FLAT_FIELDS}
    payloads = {"_d": ("details", DETAILS_PAYLOAD), "_h": ("hirer_infos", HIRER_PAYLOAD), "_i": ("job_insights", INSIGHTS_PAYLOAD),
                "_s": ("skills", SKILLS_PAYLOAD), "_j": ("specific_description", DESCRIPTION_PAYLOAD)}
    parsed = {}
    for name, (column, schema) in payloads.items():
        needed = T.StructType([f for f in schema.fields if f.name in wanted])
        if needed.fields:
            parsed[name] = J.parse(column, needed)
    return records.withColumns(parsed)


def _flat_columns() -> dict[str, Column]:
    d, h, i, s, j = (F.col(n) for n in ("_d", "_h", "_i", "_s", "_j"))
    return {
        "job_title": d["job_title"],
        "company_name": d["company_name"],
        "location": d["location"],
        "promoted_status": d["promoted_status"],
        "easy_apply_status": d["easy_apply_status"],
        "hiring_team_name": F.coalesce(h["hiring_team_name"], F.lit("Unknown")),
        "hirer_job_title": F.coalesce(h["hirer_job_title"], F.lit("Unknown")),
        "jobID": i["jobID"],
        "remote_status": i["remote_status"],
        "job_type": i["job_type"],
        "company_size": i["company_size"],
        "sector": i["sector"],
        "expertise": i["skills"],
        "stats": i["stats"],
        "scrapping_date": i["scrapping_date"],
        "other": i["Other"],
        "required_skills": s["skills"],
        "job_description": j["job_description"],
    }


def flat_postings(records: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Parse the five payloads into one flat row of 18 named fields, or of ``fields``.

    NULL hirer fields become "Unknown" ('' stays), then every string field
    loses U+0020 spaces at both ends.  ``keep`` lists input columns to carry
    along (default: the record key).
    """
    keep = RECORD_KEY if keep is None else keep
    cols = _flat_columns()
    out = {name: (X.trim_spaces(c) if name != "required_skills" else c) for name, c in cols.items()}
    names = [n for n in FLAT_FIELDS if fields is None or n in fields]
    return parse_payloads(records, names).select(*keep, *[out[n].alias(n) for n in names])


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Spaces in column names become underscores (one projection, no data moved)."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def fill_missing_remote(df: DataFrame) -> DataFrame:
    """A NULL remote status becomes "Unknown"; '' is left as it is."""
    return df.fillna({"remote_status": "Unknown"})


def stats_fields(stats: Column) -> dict[str, Column]:
    """The parts of a (trimmed) stats line."""
    applicants = X.stats_applicants(stats)
    return {
        "company": X.stats_company(stats),
        "stats_location": X.stats_location(stats),
        "is_reposted": X.stats_is_reposted(stats),
        "time_posted": X.stats_time_posted(stats),
        "applicants": applicants,
        "applicant_count": X.applicant_count(applicants),
    }


def clean_from_flat(flat: DataFrame, keep: list[str], legacy_skills: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Flat posting to the 21 clean columns, or ``fields`` of them (plus ``keep``)."""
    st = stats_fields(F.col("stats"))
    skills = X.legacy_skill_list if legacy_skills else X.clean_skill_list
    derived = {
        "hirer_job_title": X.clean_hirer_title("hirer_job_title"),
        "years_experience": X.experience_years("job_description"),
        "company": st["company"],
        "is_reposted": st["is_reposted"],
        "time_posted": st["time_posted"],
        "applicants": st["applicants"],
        "city": X.city_from_location(st["stats_location"]),
        "list_of_skills": skills("required_skills"),
    }
    return flat.select(*keep, *[(derived[n] if n in derived else F.col(n)).alias(n) for n in fields or CLEAN_FIELDS])


def clean_postings(records: DataFrame, keep: list[str] | None = None, legacy_skills: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Distinct raw records to clean postings: 21 columns per record, or ``fields`` of them."""
    keep = RECORD_KEY if keep is None else keep
    needed = None if fields is None else [DERIVED_FROM.get(f, f) for f in fields]
    return clean_from_flat(flat_postings(records, keep, needed), keep, legacy_skills, fields)


def clean_with_lineage(raw: DataFrame, legacy_skills: bool = False, copies: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Clean postings of the distinct records, carrying category, capture and
    landing time for grouping and load order.  With ``copies`` repeated landings
    stay, which spares the shuffle where they cannot change a result."""
    clean = clean_postings(raw, LINEAGE, legacy_skills, fields)
    return clean if copies else distinct_records(clean)


def posting_stats_fields(records: DataFrame) -> DataFrame:
    flat = flat_postings(records, fields=["stats"])
    st = stats_fields(F.col("stats"))
    return flat.select(*RECORD_KEY, *[c.alias(n) for n, c in st.items()])


def posting_experience(records: DataFrame) -> DataFrame:
    return flat_postings(records, fields=["job_description"]).select(*RECORD_KEY, X.experience_years("job_description").alias("years_experience"))


def posting_city(records: DataFrame) -> DataFrame:
    flat = flat_postings(records, fields=["stats"])
    return flat.select(*RECORD_KEY, X.city_from_location(X.stats_location("stats")).alias("city"))


def posting_skill_lists(records: DataFrame, legacy: bool = False) -> DataFrame:
    fn = X.legacy_skill_list if legacy else X.clean_skill_list
    return flat_postings(records, fields=["required_skills"]).select(*RECORD_KEY, fn("required_skills").alias("list_of_skills"))


def hirer_title_clean(records: DataFrame) -> DataFrame:
    return flat_postings(records, fields=["hirer_job_title"]).select(*RECORD_KEY, X.clean_hirer_title("hirer_job_title").alias("hirer_job_title"))


def with_job_id(df: DataFrame, source: str = "jobID") -> DataFrame:
    """Add ``job_id``: the posting id as a 64-bit integer, NULL when blank or
    not all digits."""
    return df.withColumn("job_id", X.digits_to_long(source))


# ---------------------------------------------------------------------------
# Payload quality
# ---------------------------------------------------------------------------

def payload_checks(records: DataFrame) -> DataFrame:
    """Per-record quality flags used by validation and monitoring."""
    p = parse_payloads(records, ["jobID", "scrapping_date", "required_skills"])
    malformed = F.lit(False)
    for c in ("details", "hirer_infos", "job_insights", "skills", "specific_description"):
        malformed = malformed | F.coalesce(~J.is_valid_json(c), F.lit(False))
    insights_object = F.coalesce(J.is_json_object("job_insights"), F.lit(False))
    insights_error = insights_object & J.has_error_key("job_insights")
    job_id = F.col("_i")["jobID"]
    return p.select(
        "*",
        malformed.alias("any_malformed"),
        (~F.coalesce(J.is_json_object("details"), F.lit(False))).alias("details_missing"),
        (F.coalesce(J.is_json_object("hirer_infos"), F.lit(False)) & J.has_error_key("hirer_infos")).alias("hirer_error"),
        insights_object.alias("insights_object"),
        insights_error.alias("insights_error"),
        (F.coalesce(J.is_json_object("specific_description"), F.lit(False)) & J.has_error_key("specific_description")).alias("description_error"),
        (insights_object & ~insights_error & (job_id.isNull() | (job_id == ""))).alias("blank_job_id"),
        (F.coalesce(F.size(F.col("_s")["skills"]), F.lit(0)) <= 0).alias("skills_empty"),
    )


def validate_raw_records(records: DataFrame) -> DataFrame:
    """Each distinct record with status 'ok' or 'quarantined' and the first
    failing check as reason, plus the raw payloads for the quarantine table."""
    c = payload_checks(records)
    i = F.col("_i")
    job_id = i["jobID"]
    bad_date = not_iso_date(i["scrapping_date"])
    reason = (F.when(F.col("any_malformed"), "malformed_json")
              .when(~F.col("insights_object") | F.col("insights_error"), "no_insights")
              .when(job_id.isNull() | ~job_id.rlike(X.ASCII_DIGITS_RE), "blank_job_id")
              .when(bad_date, "bad_capture_date"))
    return c.select(
        "batch_id", "record_pos", "job_category",
        F.when(reason.isNull(), "ok").otherwise("quarantined").alias("status"),
        reason.alias("reason"),
        "details", "hirer_infos", "job_insights", "skills", "specific_description",
    )


def not_iso_date(text: Column) -> Column:
    """True unless the text is a real date written yyyy-MM-dd."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return ~F.coalesce(shaped & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit(False))


def payload_failure_summary(raw: DataFrame) -> DataFrame:
    """Failure counts per category and capture date over the distinct records."""
    c = payload_checks(distinct_records(raw))
    flags = {"details_missing": "details_missing", "hirer_error": "hirer_error",
             "insights_error": "insights_error", "description_error": "description_error",
             "malformed": "any_malformed", "blank_job_id": "blank_job_id", "skills_empty": "skills_empty"}
    return (c.groupBy("job_category", X.utc_date("batch_ts").alias("capture_date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 *[F.sum(F.col(flag).cast("long")).alias(name) for name, flag in flags.items()]))


__all__ = [
    "CORRUPT", "RECORD_KEY", "distinct_records", "flat_postings",
    "clean_postings", "clean_with_lineage", "posting_stats_fields", "posting_experience",
    "posting_city", "posting_skill_lists", "hirer_title_clean", "with_job_id",
    "payload_checks", "validate_raw_records", "payload_failure_summary",
]
