"""The star schema: eight dimensions and the job-listings fact.

Design
------
* **Surrogate keys are 128-bit hashes of the natural key** (MD5 of the key
  written as JSON, so ``('x', NULL)`` and ``(NULL, 'x')`` differ).  They are
  stable across loads and need no global sequence; no collision is to be
  expected among 10**11 facts, and the load checks that there is none.
* **Full-key links need no lookup join.**  A dimension holds exactly the
  natural keys of the loaded postings that pass its filter, so a fact row's
  link is its own key hash whenever the row passes that filter.  Only the
  company link, which matches on the name alone while the companies filter
  looks at the size, is resolved by a join, and that join meets one row per
  company name.
* **First seen means first in load order** ``(landed_at, batch_ts, batch_id,
  record_pos)``; every dimension row stores the position of its earliest
  posting, which also serves the legacy partial-key lookups.
* Every aggregation is a partial/final hash aggregate, so a hot key (one
  employer holds a large share of postings) is combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import text as X
from hirelake.schemas import CLEAN_FIELDS, FIRST_SEEN, LOAD_ORDER


def load_order() -> Column:
    return F.struct(*[F.col(c) for c in LOAD_ORDER])


def surrogate_key(*cols: str | Column) -> Column:
    """128-bit key (16 bytes) of a natural key; NULL-aware and order-aware."""
    parts = [F.col(c).alias(c) if isinstance(c, str) else c for c in cols]
    return F.unhex(F.md5(F.to_json(F.struct(*parts))))


def _nonblank(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def unknown_if_blank(c: str) -> Column:
    return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("Unknown"))


def condition_columns() -> dict[str, Column]:
    """The converted condition columns: repost flag as boolean, date as date."""
    return {
        "promoted_status": F.col("promoted_status"),
        "easy_apply_status": F.col("easy_apply_status"),
        "is_reposted": F.col("is_reposted").eqNullSafe(F.lit("Yes")),
        "time_posted": F.col("time_posted"),
        "scrapping_date": F.try_to_date(F.col("scrapping_date"), "yyyy-MM-dd"),
    }


def _condition_present() -> Column:
    cols = ["promoted_status", "easy_apply_status", "is_reposted", "time_posted", "scrapping_date"]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


@dataclass(frozen=True)
class DimSpec:
    """How one dimension is cut from clean postings."""
    table: str
    id_col: str
    key: tuple[str, ...]
    first_seen_attrs: tuple[str, ...] = ()

    def prepare(self, clean: DataFrame, legacy: bool = False) -> DataFrame:
        """Clean postings as (key, attrs, order) rows, with ``_keep`` telling which belong to the dimension."""
        rows = clean
        if self.table == "companies":
            rows, keep = clean.withColumn("first_seen_ts", F.col("batch_ts")), F.col("company_size").isNotNull()
        elif self.table == "locations":
            if not legacy:
                rows = clean.withColumn("remote_status", unknown_if_blank("remote_status"))
            keep = _nonblank("city") & (_nonblank("remote_status") if legacy else F.lit(True))
        elif self.table == "hirers":
            keep = F.col("hiring_team_name") != ""
        elif self.table in ("job_types", "sectors", "expertise"):
            keep = F.col(self.key[0]) != ""
        elif self.table == "job_descriptions":
            keep = F.lit(True)
        elif self.table == "job_conditions":
            rows, keep = clean.withColumns(condition_columns() | {"_keep": _condition_present()}), F.col("_keep")
        else:
            raise ValueError(self.table)
        return rows.select(*self.key, *self.first_seen_attrs, load_order().alias(FIRST_SEEN), F.coalesce(keep, F.lit(False)).alias("_keep"))

    def incoming(self, clean: DataFrame, legacy: bool = False) -> DataFrame:
        """One row per natural key of this load, with its first-seen values.

        Rows are dropped after grouping: a filter before it would move below the
        parsing of the payloads and parse each of them again."""
        rows = self.prepare(clean, legacy)
        order = F.when(F.col("_keep"), F.col(FIRST_SEEN))
        keys = rows.groupBy(*[F.col(k) for k in self.key])
        if self.first_seen_attrs:
            value = F.struct(*self.first_seen_attrs, F.col(FIRST_SEEN))
            agg = (keys.agg(F.min_by(value, order).alias("_v"), F.bool_or("_keep").alias("_keep"))
                   .select(*self.key, *[F.col("_v")[a].alias(a) for a in self.first_seen_attrs],
                           F.col("_v")[FIRST_SEEN].alias(FIRST_SEEN), "_keep"))
        else:
            agg = keys.agg(F.min(order).alias(FIRST_SEEN), F.bool_or("_keep").alias("_keep"))
        return agg.filter("_keep").select(surrogate_key(*self.key).alias(self.id_col), *self.key,
                                          *self.first_seen_attrs, FIRST_SEEN)


DIMENSIONS: dict[str, DimSpec] = {
    "companies": DimSpec("companies", "company_id", ("company_name",), ("company_size", "first_seen_ts")),
    "locations": DimSpec("locations", "location_id", ("city", "remote_status")),
    "hirers": DimSpec("hirers", "hirer_id", ("hiring_team_name", "hirer_job_title")),
    "job_types": DimSpec("job_types", "job_type_id", ("job_type",)),
    "sectors": DimSpec("sectors", "sector_id", ("sector",)),
    "expertise": DimSpec("expertise", "expertise_id", ("expertise",)),
    "job_descriptions": DimSpec("job_descriptions", "description_id", ("job_description",), ("list_of_skills",)),
    "job_conditions": DimSpec("job_conditions", "condition_id",
                              ("promoted_status", "easy_apply_status", "is_reposted", "time_posted", "scrapping_date")),
}


# ---------------------------------------------------------------------------
# Distinct observations and the fact
# ---------------------------------------------------------------------------

def distinct_listings(clean: DataFrame) -> DataFrame:
    """One row per distinct combination of the 21 clean columns, with the
    batch of its earliest occurrence in load order and its number of records."""
    return (clean.groupBy(*CLEAN_FIELDS)
            .agg(F.min_by(F.col("batch_id"), load_order()).alias("first_batch_id"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min(load_order()).alias(FIRST_SEEN)))


def _link(present: Column, *key: str) -> Column:
    return F.when(present, surrogate_key(*key))


def _with_company(base: DataFrame, companies: DataFrame) -> DataFrame:
    comp = companies.select("company_id", F.col("company_name").alias("_dim_company_name"),
                            F.col("company_size").alias("_dim_company_size"))
    return base.join(comp, base["_company_name"].eqNullSafe(comp["_dim_company_name"]), "left")


def fact_rows(listings: DataFrame, companies: DataFrame | None, legacy: bool = False) -> DataFrame:
    """Fact rows with all eight links and the linked attributes.

    ``companies`` is the only dimension met by a join (one row per name, so rows
    never multiply).  Without it the company link is the key of the name, whether
    or not a company row exists yet: stored facts are linked this way, and readers
    resolve the link, so a company whose size arrives with a later load is found.
    """
    conv = condition_columns()
    base = listings.select(
        surrogate_key(*CLEAN_FIELDS).alias("job_listing_id"),
        X.digits_to_long("jobID").alias("source_job_id"),
        "job_title",
        X.applicant_count("applicants").alias("applicants"),
        (F.coalesce(F.col("years_experience"), F.lit(100000)) if legacy else F.col("years_experience")).alias("years_experience"),
        F.col("company_name").alias("_company_name"), surrogate_key("company_name").alias("_company_key"),
        "city", "hiring_team_name", "hirer_job_title", "job_type", "sector", "expertise", "job_description",
        (F.col("remote_status") if legacy else unknown_if_blank("remote_status")).alias("remote_status"),
        *[c.alias(n) for n, c in conv.items()],
        _condition_present().alias("_has_condition"),
        "first_batch_id", "copies", FIRST_SEEN,
    )
    if companies is None:
        none = F.lit(None).cast("string")
        joined = base.withColumns({"company_id": F.col("_company_key"), "_dim_company_name": none, "_dim_company_size": none})
    else:
        joined = _with_company(base, companies)
    loc_present = _nonblank("city") & (_nonblank("remote_status") if legacy else F.lit(True))
    out = joined.select(
        "job_listing_id", "source_job_id", "job_title", "applicants", "years_experience",
        "company_id",
        _link(loc_present, "city", "remote_status").alias("location_id"),
        _link(F.col("hiring_team_name") != "", "hiring_team_name", "hirer_job_title").alias("hirer_id"),
        _link(F.col("job_type") != "", "job_type").alias("job_type_id"),
        _link(F.col("sector") != "", "sector").alias("sector_id"),
        _link(F.col("expertise") != "", "expertise").alias("expertise_id"),
        surrogate_key("job_description").alias("description_id"),
        _link(F.col("_has_condition"), "promoted_status", "easy_apply_status", "is_reposted",
              "time_posted", "scrapping_date").alias("condition_id"),
        # linked attributes (NULL when the link is missing)
        F.when(F.col("company_id").isNotNull(), F.col("_dim_company_name")).alias("company_name"),
        F.col("_dim_company_size").alias("company_size"),
        F.when(loc_present, F.col("city")).alias("city"),
        F.when(loc_present, F.col("remote_status")).alias("remote_status"),
        F.when(F.col("hiring_team_name") != "", F.col("hiring_team_name")).alias("hiring_team_name"),
        F.when(F.col("hiring_team_name") != "", F.col("hirer_job_title")).alias("hirer_job_title"),
        F.when(F.col("job_type") != "", F.col("job_type")).alias("job_type"),
        F.when(F.col("sector") != "", F.col("sector")).alias("sector"),
        F.when(F.col("expertise") != "", F.col("expertise")).alias("expertise"),
        *[F.when(F.col("_has_condition"), F.col(n)).alias(n)
          for n in ("promoted_status", "easy_apply_status", "is_reposted", "time_posted")],
        F.when(F.col("_has_condition"), F.col("scrapping_date")).alias("capture_date"),
        "first_batch_id", "copies", FIRST_SEEN,
        *([F.col("city").alias("_raw_city"), F.col("hiring_team_name").alias("_raw_hirer"),
           F.col("time_posted").alias("_raw_tp")] if legacy else []),
    )
    return out


def legacy_relink(facts: DataFrame, locations: DataFrame, hirers: DataFrame, conditions: DataFrame) -> DataFrame:
    """Replace the location, hirer and condition links with the legacy
    partial-key lookups: by city, by hirer name and by posting age alone,
    each taking the dimension row created first."""
    first_loc = (locations.groupBy("city")
                 .agg(F.min_by(F.struct("location_id", "remote_status"), F.col(FIRST_SEEN)).alias("_l"))
                 .select(F.col("city").alias("_lc"), F.col("_l.location_id").alias("_location_id"),
                         F.col("_l.remote_status").alias("_remote_status")))
    first_hirer = (hirers.groupBy("hiring_team_name")
                   .agg(F.min_by(F.struct("hirer_id", "hirer_job_title"), F.col(FIRST_SEEN)).alias("_h"))
                   .select(F.col("hiring_team_name").alias("_hn"), F.col("_h.hirer_id").alias("_hirer_id"),
                           F.col("_h.hirer_job_title").alias("_hirer_job_title")))
    cond_cols = ["condition_id", "promoted_status", "easy_apply_status", "is_reposted", "scrapping_date"]
    first_cond = (conditions.groupBy("time_posted")
                  .agg(F.min_by(F.struct(*cond_cols), F.col(FIRST_SEEN)).alias("_c"))
                  .select(F.col("time_posted").alias("_tp"), *[F.col(f"_c.{c}").alias(f"_{c}") for c in cond_cols]))
    f = (facts.join(first_loc, facts["_raw_city"] == first_loc["_lc"], "left")
         .join(first_hirer, facts["_raw_hirer"] == first_hirer["_hn"], "left")
         .join(first_cond, facts["_raw_tp"] == first_cond["_tp"], "left"))
    return f.select(
        "job_listing_id", "source_job_id", "job_title", "applicants", "years_experience", "company_id",
        F.col("_location_id").alias("location_id"), F.col("_hirer_id").alias("hirer_id"),
        "job_type_id", "sector_id", "expertise_id", "description_id",
        F.col("_condition_id").alias("condition_id"),
        "company_name", "company_size",
        F.when(F.col("_location_id").isNotNull(), F.col("_raw_city")).alias("city"),
        F.col("_remote_status").alias("remote_status"),
        F.when(F.col("_hirer_id").isNotNull(), F.col("_raw_hirer")).alias("hiring_team_name"),
        F.col("_hirer_job_title").alias("hirer_job_title"),
        "job_type", "sector", "expertise",
        F.col("_promoted_status").alias("promoted_status"),
        F.col("_easy_apply_status").alias("easy_apply_status"),
        F.col("_is_reposted").alias("is_reposted"),
        F.when(F.col("_condition_id").isNotNull(), F.col("_tp")).alias("time_posted"),
        F.col("_scrapping_date").alias("capture_date"),
        "first_batch_id", "copies", FIRST_SEEN,
    )


@dataclass
class Warehouse:
    """The nine tables as DataFrames.  ``job_listings`` carries, next to its
    foreign keys, the attributes reached through them (NULL where a link is
    missing), which is what the reports filter and group on."""
    companies: DataFrame
    locations: DataFrame
    hirers: DataFrame
    job_types: DataFrame
    sectors: DataFrame
    expertise: DataFrame
    job_descriptions: DataFrame
    job_conditions: DataFrame
    job_listings: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


FACT_OUTPUT = [
    "source_job_id", "job_title", "applicants", "years_experience", "company_name", "company_size",
    "city", "remote_status", "hiring_team_name", "job_type", "sector", "expertise",
    "promoted_status", "easy_apply_status", "is_reposted", "time_posted", "capture_date",
]


def build_warehouse(clean: DataFrame, legacy: bool = False) -> Warehouse:
    """The whole warehouse over one set of clean postings (with load-order
    lineage columns), as lazy DataFrames.

    ``legacy`` reproduces the original loader: legacy skill lists are expected
    in ``clean``, blank remote statuses are not replaced, missing experience
    becomes 100000, and locations, hirers and conditions are looked up by part
    of their key.
    """
    dims = {name: spec.incoming(clean, legacy) for name, spec in DIMENSIONS.items()}
    listings = distinct_listings(clean)
    facts = fact_rows(listings, dims["companies"], legacy)
    if legacy:
        facts = legacy_relink(facts, dims["locations"], dims["hirers"], dims["job_conditions"])
    return Warehouse(job_listings=facts, **dims)
