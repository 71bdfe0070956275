"""Input at the edges: very long texts, trailing text, late companies, deep markup.
All rows are made up or deliberately corrupted for these tests."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from hirelake.functions import json as J
from hirelake.operators import cleaning
from hirelake.plans import loads, reports
from hirelake.sources import batch_files, lake, warehouse_store
from tests import rows


def test_zones_keep_long_texts_and_microseconds(spark, workdir):
    at = rows.T0 + timedelta(microseconds=123456)
    raw = rows.raw_frame(spark, [rows.record(1, 0, ts=at, description="x" * 21_000_000)])
    lake.write_raw_zone(raw, f"{workdir}/raw")
    back = lake.read_raw_zone(spark, f"{workdir}/raw")
    assert [r.n for r in back.selectExpr("length(specific_description) n").collect()] == [len(rows.payloads(description="x" * 21_000_000)["specific_description"])]
    assert back.exceptAll(lake.raw_zone_rows(raw)).count() == 0
    lake.write_processed_zone(raw, f"{workdir}/processed")
    assert lake.read_processed_zone(spark, f"{workdir}/processed").selectExpr("length(job_description) n").first().n == 21_000_000


@pytest.mark.parametrize(("text", "valid"), [('{"a": "x"}', True), (' {"a": "x"} ', True), ('{"a": "x"} junk', False), ('{"a": "x"},"k":2', False),
                                             ('{"a": "x"},{"a": "y"}', False), ('{"a": "x"', False), ("", False), ("{'a': 'x'}", False)])
def test_a_text_is_one_json_value_or_invalid(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(J.is_valid_json("t").alias("valid"), J.parse("t", "a string")["a"].alias("a")).first()
    assert (row.valid, row.a) == (valid, "x" if valid else None)


def test_null_error_keys_are_errors(spark):
    failed = {**rows.payloads(), "job_insights": '{"error": null}'}
    raw = rows.raw_frame(spark, [rows.record(1, 0, override=failed)])
    summary = cleaning.payload_failure_summary(raw).first()
    assert (summary.insights_error, summary.blank_job_id) == (1, 0)


def test_a_company_size_that_arrives_later_is_found(spark, workdir):
    first, second = rows.record(1, 0, job_id="1", size=None), rows.record(2, 0, job_id="2", size="11-50 employees")

    def listings(root):
        view = warehouse_store.star_view(warehouse_store.read_tables(spark, root)).job_listings
        return sorted(view.select("source_job_id", "company_name", "company_size", "city", "sector").collect())

    for record in (first, second):
        loads.load_records(spark, rows.raw_frame(spark, [record]), f"{workdir}/steps")
    loads.load_records(spark, rows.raw_frame(spark, [first, second]), f"{workdir}/once")
    assert listings(f"{workdir}/steps") == listings(f"{workdir}/once")
    assert {r.company_size for r in listings(f"{workdir}/once")} == {"11-50 employees"}


def test_impossible_dates_and_trailing_text_in_batch_files(spark):
    body = json.dumps([rows.payloads()])
    files = spark.createDataFrame([("raw/jobs/data/2024/02/31/data_20240231T101010.json", body),
                                   ("raw/jobs/data/2024/02/01/data_20240201T101010.json", body + ',"k":2')], "file_path string, body string")
    records, rejects, _ = batch_files.decode_batch_files(files)
    assert [r.capture_ts for r in records.collect()] == [None]
    assert [r.reason for r in rejects.collect()] == ["malformed_json"]


def test_date_range_takes_nothing_after_it():
    with pytest.raises(ValueError):
        reports.parse_date_range("04/08/2024 - 04/21/2024\n")
