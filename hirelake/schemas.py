"""Declared schemas for every stored shape: raw records, payloads, clean
postings, lake zones and the nine warehouse tables.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
D = T.DateType()
B = T.BooleanType()
SKILLS = T.ArrayType(T.StringType())


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PAYLOAD_COLUMNS = ["details", "hirer_infos", "job_insights", "skills", "specific_description"]

# One raw posting record as landed in the raw zone.
RAW_RECORD = _struct(
    ("batch_id", L), ("record_pos", I), ("job_category", S), ("batch_ts", TS),
    ("landed_at", TS), ("source_file", S),
    *[(c, S) for c in PAYLOAD_COLUMNS],
)

# JSON payloads.  "error"/"error2" mark extraction failures; _corrupt_record
# receives text that is not a JSON object of this shape.
CORRUPT = "_corrupt_record"
DETAILS_PAYLOAD = _struct(
    ("job_title", S), ("company_name", S), ("location", S),
    ("promoted_status", S), ("easy_apply_status", S), (CORRUPT, S),
)
HIRER_PAYLOAD = _struct(("hiring_team_name", S), ("hirer_job_title", S), ("error", S), ("error2", S), (CORRUPT, S))
INSIGHTS_PAYLOAD = _struct(
    ("jobID", S), ("remote_status", S), ("job_type", S), ("company_size", S), ("sector", S),
    ("skills", S), ("stats", S), ("scrapping_date", S), ("Other", S),
    ("error", S), ("error2", S), (CORRUPT, S),
)
SKILLS_PAYLOAD = _struct(("skills", SKILLS), (CORRUPT, S))
DESCRIPTION_PAYLOAD = _struct(("job_description", S), ("error", S), ("error2", S), (CORRUPT, S))

# Flat posting: the payload fields side by side.
FLAT_FIELDS = [
    "job_title", "company_name", "location", "promoted_status", "easy_apply_status",
    "hiring_team_name", "hirer_job_title", "jobID", "remote_status", "job_type",
    "company_size", "sector", "expertise", "stats", "scrapping_date", "other",
    "required_skills", "job_description",
]

# Clean posting: the 21 columns that define one observation.
CLEAN_FIELDS = [
    "job_title", "company_name", "promoted_status", "easy_apply_status", "hiring_team_name",
    "hirer_job_title", "jobID", "remote_status", "job_type", "company_size", "sector",
    "expertise", "scrapping_date", "job_description", "years_experience", "company",
    "is_reposted", "time_posted", "applicants", "city", "list_of_skills",
]
CLEAN_TYPES = {name: S for name in CLEAN_FIELDS}
CLEAN_TYPES["years_experience"] = I
CLEAN_TYPES["list_of_skills"] = SKILLS

# Columns that fix the order in which an incremental loader sees records.
LOAD_ORDER = ["landed_at", "batch_ts", "batch_id", "record_pos"]

PROCESSED_ZONE = _struct(
    ("job_category", S), ("ingest_date", D), ("batch_id", L), ("record_pos", I),
    *[(c, CLEAN_TYPES[c]) for c in CLEAN_FIELDS],
)

RAW_ZONE = _struct(
    ("job_category", S), ("ingest_date", D), ("batch_id", L), ("batch_ts", TS),
    ("record_pos", I), ("source_file", S), *[(c, S) for c in PAYLOAD_COLUMNS],
)

# Warehouse tables.  Surrogate keys are 128-bit hashes of the natural key.
K = T.BinaryType()
FIRST_SEEN = "first_seen"
ORDER_STRUCT = T.StructType([
    T.StructField("landed_at", TS), T.StructField("batch_ts", TS),
    T.StructField("batch_id", L), T.StructField("record_pos", I),
])
WAREHOUSE = {
    "companies": _struct(("company_id", K), ("company_name", S), ("company_size", S),
                         ("first_seen_ts", TS), (FIRST_SEEN, ORDER_STRUCT)),
    "locations": _struct(("location_id", K), ("city", S), ("remote_status", S), (FIRST_SEEN, ORDER_STRUCT)),
    "hirers": _struct(("hirer_id", K), ("hiring_team_name", S), ("hirer_job_title", S), (FIRST_SEEN, ORDER_STRUCT)),
    "job_types": _struct(("job_type_id", K), ("job_type", S), (FIRST_SEEN, ORDER_STRUCT)),
    "sectors": _struct(("sector_id", K), ("sector", S), (FIRST_SEEN, ORDER_STRUCT)),
    "expertise": _struct(("expertise_id", K), ("expertise", S), (FIRST_SEEN, ORDER_STRUCT)),
    "job_descriptions": _struct(("description_id", K), ("job_description", S), ("list_of_skills", SKILLS),
                                (FIRST_SEEN, ORDER_STRUCT)),
    "job_conditions": _struct(("condition_id", K), ("promoted_status", S), ("easy_apply_status", S),
                              ("is_reposted", B), ("time_posted", S), ("scrapping_date", D),
                              (FIRST_SEEN, ORDER_STRUCT)),
    "job_listings": _struct(
        ("job_listing_id", K), ("company_id", K), ("location_id", K), ("hirer_id", K),
        ("job_type_id", K), ("sector_id", K), ("expertise_id", K), ("description_id", K),
        ("condition_id", K), ("source_job_id", L), ("job_title", S), ("applicants", I),
        ("years_experience", I), ("capture_date", D), ("first_batch_id", L), ("copies", L),
        (FIRST_SEEN, ORDER_STRUCT),
    ),
}
DIMENSION_TABLES = [
    "companies", "locations", "hirers", "job_types", "sectors", "expertise",
    "job_descriptions", "job_conditions",
]
FACT_TABLE = "job_listings"
WAREHOUSE_TABLES = DIMENSION_TABLES + [FACT_TABLE]
