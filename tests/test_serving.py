"""Request serving against a brute-force answer per request."""

from __future__ import annotations

from datetime import datetime

from hirelake.plans import serving
from hirelake.plans import tables as TB

# made-up dashboard requests covering every filter and the invalid forms
REQUESTS = [
    (1, None, None, None, None, None, None),
    (2, "04/01/2024 - 04/30/2024", None, None, None, None, None),
    (3, "04/31/2024 - 05/02/2024", None, None, None, None, None),
    (4, "2024-04-01 - 2024-04-30", None, None, None, None, None),
    (5, "", "", "", "", 10, 50),
    (6, None, None, None, None, 60, 20),
    (7, "05/10/2024 - 04/10/2024", None, None, None, None, None),
    (8, None, None, "Full-time", None, None, 30),
]


def test_answers_match_brute_force(spark, sf_small):
    w = TB.warehouse(spark, sf_small)
    facts = w.job_listings.select("company_name", "city", "job_type", "capture_date", "applicants").toPandas()
    some = facts.dropna().iloc[0]
    reqs = REQUESTS + [(9, None, some["company_name"], some["job_type"], some["city"], None, None)]
    df = spark.createDataFrame(
        [(r[0], datetime(2024, 5, 1), r[1], r[2], r[3], r[4], r[5], r[6]) for r in reqs],
        TB.DASHBOARD_REQUESTS)
    answers, quarantine = serving.serve_requests(w, df)
    got = {r["request_id"]: (r["status"], r["matched_listings"], r["avg_applicants"]) for r in answers.collect()}
    assert {r["request_id"] for r in quarantine.collect()} == {3, 4, 6}
    for rid, rng, company, job_type, city, lo, hi in reqs:
        if rid in (3, 4, 6):
            assert got[rid] == ("invalid", None, None)
            continue
        sel = facts
        if rng:
            a, b = (datetime.strptime(p, "%m/%d/%Y").date() for p in rng.split(" - "))
            sel = sel[(sel.capture_date >= a) & (sel.capture_date <= b)]
        for col, val in (("company_name", company), ("job_type", job_type), ("city", city)):
            if val:
                sel = sel[sel[col] == val]
        if lo is not None:
            sel = sel[sel.applicants >= lo]
        if hi is not None:
            sel = sel[sel.applicants <= hi]
        status, n, avg = got[rid]
        assert status == "ok" and n == len(sel), rid
        if len(sel):
            assert abs(avg - sel.applicants.mean()) < 1e-9
        else:
            assert avg is None
