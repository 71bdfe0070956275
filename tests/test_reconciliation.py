"""Jobs named by stored pages, batch files and raw records, on made-up rows."""

from __future__ import annotations

from datetime import date, timedelta

from hirelake.operators.reconciliation import COMPARED, extraction_drift, reconcile_posting_sources
from hirelake.plans.tables import JOB_PAGES
from tests.rows import T0, raw_frame, record


def test_one_row_per_job_over_all_sources(spark):
    day = timedelta(days=1)
    pages = spark.createDataFrame([(k, f"https://example.org/jobs?currentJobId={job}", "", T0 + k * day, "data", 0)
                                   for k, job in enumerate(["7", "7", "8", "", "x1"])], JOB_PAGES)
    filed = raw_frame(spark, [record(50, 0, job_id="7", ts=T0 - day), record(50, 1, job_id="9"), record(50, 2, job_id="")])
    raw = raw_frame(spark, [record(1, 0, job_id=" 7 ", ts=T0 + 9 * day), record(1, 0, job_id=" 7 ", ts=T0 + 9 * day, landed_delay_h=5), record(1, 1, job_id="10"), record(1, 2, job_id="n/a")])
    found = {r.job_id: tuple(r)[1:] for r in reconcile_posting_sources(pages, filed, raw).collect()}
    assert found == {7: (2, 1, 1, T0 - day, T0 + 9 * day), 8: (1, 0, 0, T0 + 2 * day, T0 + 2 * day), 9: (0, 1, 0, T0, T0), 10: (0, 0, 1, T0, T0)}


PARTS = """url string, captured_at timestamp, card_index int, dom struct<h1_texts: array<string>,
    cards: array<struct<job_title: string, company_name: string, location: string, footer_items: array<string>, apply_text: string>>,
    hirer_name: string, hirer_title: string, stats: string, insights: array<struct<text: string, spans: array<string>>>>"""


def test_pages_are_compared_with_the_nearest_record(spark):
    def page(job, hours, title="Analyst", hirer="Unknown", index=0, heading="Jobs"):
        employees = ("11-50 employees", []), ("Full-time", ["Full-time"])
        return (f"https://example.org/jobs?currentJobId={job}", T0 + timedelta(hours=hours), index,
                ([heading], [(title, "Acme", "Rabat", [], None)], hirer, "Lead", "Acme", list(employees)))

    def landed(job, hours, batch, title, hirer="Hirer"):
        values = {"job_title": title, "company_name": " Acme", "job_type": "Full-time", "hiring_team_name": hirer}
        return (job, T0 + timedelta(hours=hours), batch, 0, *[values.get(name, "") for name in COMPARED])

    pages = [page(1, 0), page(1, 5, index=7), page(2, 0), page(3, 0), page("", 0), page(1, 0, heading="No matching jobs found for x")]
    # Job 1 was captured equally long before and after its first page: the earlier record counts, and of its copies the lower batch.
    records = [landed(1, 1, 1, "Later"), landed(1, -1, 3, "Wrong"), landed(1, -1, 2, " Analyst "), landed(2, 3, 4, "Clerk", "Not Available"), landed(None, 0, 5, "x")]
    raw = spark.createDataFrame(records, "job_id long, batch_ts timestamp, batch_id long, record_pos int, " + ", ".join(f"{c} string" for c in COMPARED))
    found = {r.field: tuple(r)[1:] for r in extraction_drift(spark.createDataFrame(pages, PARTS), raw).collect()}
    week = date(2024, 4, 8)
    assert set(found) == set(COMPARED)
    assert found["job_title"] == (week, 3, 0, 1, 1)
    assert found["company_name"] == (week, 3, 0, 1, 0)
    assert found["job_type"] == (week, 3, 0, 0, 0)
    assert found["hiring_team_name"] == (week, 3, 0, 2, 0)
