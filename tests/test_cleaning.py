"""Parsing payloads into flat and clean postings."""

from __future__ import annotations

import json

from hirelake.operators import cleaning
from tests.rows import payloads, raw_frame, record


def _with(**changes):
    p = payloads()
    p.update(changes)
    return p


def test_flat_posting_fields_and_defaults(spark):
    rows = [
        record(1, 0),
        # made-up failure payloads as the collector writes them
        record(1, 1, override=_with(details=None, hirer_infos='{"error": "no hirer card"}',
                                    job_insights='{"error2": "insight list incomplete"}',
                                    specific_description='{"job_description": "cut sh')),
        record(1, 2, override=_with(hirer_infos=json.dumps({"hiring_team_name": "  Ana  ", "hirer_job_title": ""}))),
        record(1, 2),  # a second landing of the same record
    ]
    flat = {r["record_pos"]: r for r in cleaning.flat_postings(cleaning.distinct_records(raw_frame(spark, rows))).collect()}
    assert len(flat) == 3
    ok = flat[0]
    assert ok["job_title"] == "Data Analyst" and ok["jobID"] == "3800000001"
    assert ok["expertise"] == "SQL, +8 more" and ok["required_skills"] == ["SQL", "Python", "and Spark"]
    bad = flat[1]
    assert bad["job_title"] is None and bad["jobID"] is None and bad["job_description"] is None
    assert bad["hiring_team_name"] == "Unknown" and bad["hirer_job_title"] == "Unknown"
    assert flat[2]["hiring_team_name"] == "Ana" and flat[2]["hirer_job_title"] == ""


def test_trim_keeps_tabs_and_newlines(spark):
    rows = [record(1, 0, title=" \tLead\n ", company="  Acme ")]
    row = cleaning.flat_postings(raw_frame(spark, rows)).first()
    assert row["job_title"] == "\tLead\n" and row["company_name"] == "Acme"


def test_clean_posting_columns(spark):
    row = cleaning.clean_postings(raw_frame(spark, [record(1, 0)])).first()
    assert row["hirer_job_title"] == "talentlead"
    assert row["years_experience"] == 3
    assert (row["company"], row["is_reposted"], row["time_posted"], row["applicants"]) == (
        "Acme", "No", "2 weeks ago", "25 applicants")
    assert row["city"] == "Rabat" and row["list_of_skills"] == ["SQL", "Python", "Spark"]


def test_validation_reasons(spark):
    rows = [
        record(1, 0),
        record(1, 1, override=_with(skills='{"skills": [')),
        record(1, 2, override=_with(job_insights='{"error": "x"}')),
        record(1, 3, job_id=""),
        record(1, 4, date="2024-02-30"),
        record(1, 5, override=_with(details=None)),
    ]
    got = {r["record_pos"]: r["reason"] for r in cleaning.validate_raw_records(raw_frame(spark, rows)).collect()}
    assert got == {0: None, 1: "malformed_json", 2: "no_insights", 3: "blank_job_id", 4: "bad_capture_date", 5: None}


def test_failure_summary_counts(spark):
    rows = [
        record(1, 0),
        record(1, 1, override=_with(details="null", hirer_infos='{"error": "x"}')),
        record(1, 2, job_id="", skills=()),
    ]
    row = cleaning.payload_failure_summary(raw_frame(spark, rows)).first()
    assert (row["records"], row["details_missing"], row["hirer_error"], row["blank_job_id"], row["skills_empty"]) == (
        3, 1, 1, 1, 1)


def test_column_names_and_remote_fill(spark):
    df = spark.createDataFrame([(None, "x"), ("", "y")], "remote_status string, `Required Skills` string")
    out = cleaning.fill_missing_remote(cleaning.normalize_column_names(df))
    assert out.columns == ["remote_status", "Required_Skills"]
    assert [r["remote_status"] for r in out.collect()] == ["Unknown", ""]
