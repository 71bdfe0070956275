"""Charts of many requests against the single reports under the same filters."""

from __future__ import annotations

from datetime import datetime

import pytest

from hirelake.plans import charts, reports
from hirelake.plans import tables as TB

# made-up dashboard requests: filters, their repetition, and the invalid forms
REQUESTS = [
    (1, None, None, None, None, None, None),
    (2, "", "", "", "", None, None),
    (3, "04/01/2024 - 04/30/2024", None, "Full-time", None, 10, 50),
    (4, "05/10/2024 - 04/10/2024", None, None, None, None, 30),
    (5, "04/31/2024 - 05/02/2024", None, None, None, None, None),
    (6, None, None, None, None, 60, 20),
    (7, None, "No such company", None, None, 1, None),
]


def test_charts_equal_single_reports(spark, sf_small, monkeypatch):
    monkeypatch.setattr(charts, "COMPANIES", 7)
    monkeypatch.setattr(charts, "RANGES", 2)
    w = TB.warehouse(spark, sf_small, materialize=True)
    some = w.job_listings.filter("company_name is not null and city is not null").select("company_name", "city").orderBy("job_listing_id").first()
    asked = [*REQUESTS, (8, "03/01/2024 - 05/31/2024", some["company_name"], None, some["city"], None, None)]
    requests = spark.createDataFrame([(r[0], datetime(2024, 5, 1), r[1], r[2], r[3], r[4], r[5], r[6]) for r in asked], TB.DASHBOARD_REQUESTS)
    found = {}
    for r in charts.serve_charts(w, requests).collect():
        assert found.setdefault(r.request_id, {}).setdefault((r.report, r.label), r.metric_value) == r.metric_value
    assert set(found) == {1, 2, 3, 4, 7, 8} and found[1] == found[2]
    for number in (1, 3, 4, 8):
        _, dates, company, job_type, city, low, high = asked[number - 1]
        f = reports.Filters(dates, company, city, job_type, low, high)
        single = {(r.report, r.label): r.metric_value for r in reports.report_bundle(w, f).collect() if r.report not in ("jobs_by_company", "headline_totals")}
        assert found[number] == pytest.approx(single, nan_ok=True), number
