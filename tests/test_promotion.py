"""Applicants of promoted jobs against comparable ones, on made-up jobs."""

from __future__ import annotations

import pytest

from hirelake.operators.promotion import promotion_effect

JOBS = "promoted_status string, easy_apply_status string, sector string, job_type string, time_posted string, applicant_count int"
P, N, E, M = "Promoted", "Not Promoted", "Easy Apply", "Not Easy Apply"


def test_effect_by_hand(spark):
    rows = [(P, E, None, "", "1 day ago", n) for n in (10, 20)] + [(N, E, None, "", "1 day ago", n) for n in (4, 6, 8)]
    rows += [(P, M, "s", "", "1 day ago", n) for n in (5, 5, 5, 5)] + [(N, M, "s", "", "1 day ago", n) for n in (7, 7)]
    rows += [(P, E, "", "", "1 day ago", 99), (N, E, "", "", "1 day ago", 1), (N, E, "", "", "1 day ago", 1), (None, E, "s", "", "1 day ago", 50), (P, None, "s", "", "1 day ago", 50)]
    found = {r.treatment: tuple(r)[1:] for r in promotion_effect(spark.createDataFrame(rows, JOBS)).collect()}
    # Weights 2/6 and 4/6; variances 50 of 2 and 4 of 3, then none.
    assert found["promoted"] == (pytest.approx(9 / 3 - 2 * 2 / 3), pytest.approx((50 / 2 + 4 / 3) ** 0.5 / 3), 6, 1)
    assert found["easy_apply"] == (None, None, 0, 8)


def test_no_jobs_give_two_empty_rows(spark):
    assert {tuple(r) for r in promotion_effect(spark.createDataFrame([], JOBS)).collect()} == {("promoted", None, None, 0, 0), ("easy_apply", None, None, 0, 0)}
