"""Dashboard reports: zero-filled groups, filters, ordering and the bundle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelake.operators import cleaning
from hirelake.operators.warehouse import build_warehouse
from hirelake.plans import reports as R
from hirelake.plans import tables as TB
from tests.rows import raw_frame, record


@pytest.fixture(scope="module")
def wh(spark, sf_small):
    return TB.warehouse(spark, sf_small)


def test_zero_filled_counts_keep_every_dimension_row(wh):
    out = R.jobs_by_company(wh, R.Filters(company="no such employer"))
    assert out.count() == wh.companies.count()
    assert out.agg(F.sum("job_count")).first()[0] == 0
    total = R.jobs_by_company(wh).agg(F.sum("job_count")).first()[0]
    assert total == wh.job_listings.filter(F.col("company_id").isNotNull()).count()


def test_filters_combine_on_linked_attributes(wh):
    f = wh.job_listings
    city = f.filter(F.col("city").isNotNull()).first()["city"]
    got = R.jobs_by_job_type(wh, R.Filters(location=city)).agg(F.sum("job_count")).first()[0]
    assert got == f.filter((F.col("city") == city) & F.col("job_type_id").isNotNull()).count()
    rng = "04/01/2024 - 04/30/2024"
    dated = R.jobs_by_sector(wh, R.Filters(date_range=rng)).agg(F.sum("job_count")).first()[0]
    assert dated == f.filter(F.col("capture_date").between("2024-04-01", "2024-04-30")
                             & F.col("sector_id").isNotNull()).count()


def test_filter_options_by_hand(spark):
    rows = [record(1, 0, remote="Hybrid"), record(1, 1, remote="Remote", company="Beta"), record(1, 2, remote="Remote", company="Beta", job_type="Part-time"),
            record(1, 3, size=None, company="No size", job_type="", stats="No size · 2 weeks ago")]
    w = build_warehouse(cleaning.clean_with_lineage(raw_frame(spark, rows)))
    assert sorted((r.facet, r.option_value) for r in R.filter_options(w).collect()) == [
        ("company", "Acme"), ("company", "Beta"), ("job_type", "Full-time"), ("job_type", "Part-time"), ("location", "Rabat"), ("location", "Rabat")]


def test_malformed_date_range_raises():
    with pytest.raises(ValueError):
        R.Filters(date_range="2024-04-01 - 2024-04-30").predicate()
    assert R.parse_date_range("04/08/2024 - 04/21/2024")[0].day == 8


def test_top_companies_order_and_places(wh):
    rows = R.top_companies(wh, "04/08/2024 - 04/21/2024").collect()
    assert [r["place"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["job_count"], r["company_name"] is None, r["company_name"] or "") for r in rows]
    assert keys == sorted(keys)


def test_averages_keep_groups_that_fail_the_filter(wh):
    out = R.avg_applicants_by_sector(wh, R.Filters(company="no such employer")).collect()
    assert out and all(r["avg_applicants"] is None for r in out)
    assert any(r["job_type"] is None for r in R.avg_applicants_by_job_type(wh).collect()) == \
        (wh.job_listings.filter(F.col("job_type").isNull()).count() > 0)


def test_bundle_parts_equal_reports(wh):
    bundle = R.report_bundle(wh)
    part = {(r["label"], r["metric_value"]) for r in bundle.filter(F.col("report") == "jobs_by_sector").collect()}
    direct = {(r["sector"], float(r["job_count"])) for r in R.jobs_by_sector(wh).collect()}
    assert part == direct
    totals = {r["label"]: r["metric_value"] for r in bundle.filter(F.col("report") == "headline_totals").collect()}
    assert totals["total_job_listings"] == wh.job_listings.count()


def test_sector_intensity_is_relative_to_the_top_average(wh):
    rows = R.sector_intensity(wh).collect()
    top = max(r["avg_applicants"] for r in rows if r["avg_applicants"] is not None)
    for r in rows:
        if r["avg_applicants"] is not None:
            assert abs(r["intensity"] - int(100 * r["avg_applicants"] / top + 0.5) / 100) < 1e-9


def test_bundle_matches_every_report_under_filters(wh):
    f = R.Filters(date_range="04/01/2024 - 05/31/2024", job_type="Full-time")
    bundle = R.report_bundle(wh, f)
    got = {}
    for r in bundle.collect():
        got.setdefault(r["report"], []).append((r["label"], r["metric_value"]))
    direct = {
        "jobs_by_company": (R.jobs_by_company(wh, f), ["company_name"], "job_count"),
        "jobs_by_location": (R.jobs_by_location(wh, f), ["city", "remote_status"], "job_count"),
        "jobs_by_remote_status": (R.jobs_by_remote_status(wh, f), ["remote_status"], "job_count"),
        "jobs_over_time": (R.jobs_over_time(wh, f), ["scrapping_date"], "job_count"),
        "jobs_by_promotion": (R.jobs_by_promotion(wh, f), ["promoted_status"], "job_count"),
        "jobs_by_easy_apply": (R.jobs_by_easy_apply(wh, f), ["easy_apply_status"], "job_count"),
        "jobs_by_company_size": (R.jobs_by_company_size(wh, f), ["company_size"], "job_count"),
        "avg_applicants_by_job_type": (R.avg_applicants_by_job_type(wh, f), ["job_type"], "avg_applicants"),
        "avg_applicants_by_sector": (R.avg_applicants_by_sector(wh, f), ["sector"], "avg_applicants"),
        "top_companies": (R.top_companies(wh, f.date_range), ["company_name"], "job_count"),
    }
    for name, (df, labels, metric) in direct.items():
        want = sorted(((" | ".join(r[c] for c in labels) if all(r[c] is not None for c in labels) else None,
                        None if r[metric] is None else float(r[metric])) for r in df.collect()), key=repr)
        assert sorted(got[name], key=repr) == want, name
