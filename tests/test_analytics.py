"""Job-level analytics against pandas, and incremental merges."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hirelake.operators import analytics as AN
from hirelake.operators import cleaning
from hirelake.plans import tables as TB
from tests import rows


@pytest.fixture(scope="module")
def records(spark, sf_small):
    raw = cleaning.with_details_flag(cleaning.distinct_records(TB.raw_postings(spark, sf_small)))
    return AN.job_records(cleaning.clean_postings(raw, cleaning.LINEAGE + ["details_present"])).cache()


def test_current_state_matches_pandas(records):
    pdf = records.filter(F.col("job_id").isNotNull()).toPandas().sort_values(["batch_ts", "batch_id", "record_pos"])
    last = pdf.groupby("job_id").tail(1).set_index("job_id")
    got = {r["job_id"]: r for r in AN.current_posting_state(records).collect()}
    assert set(got) == set(last.index)
    for jid, row in last.iterrows():
        assert got[jid]["company_name"] == (row["company_name"] if row["company_name"] == row["company_name"] else None)
        assert got[jid]["applicant_count"] == row["applicant_count"]
        assert got[jid]["captures"] == int((pdf.job_id == jid).sum())


def test_upsert_in_two_steps_equals_one(records):
    cut = records.agg(F.percentile_approx("batch_ts", 0.5)).first()[0]
    first = AN.current_state_rows(records.filter(F.col("batch_ts") <= cut))
    second = AN.current_state_rows(records.filter(F.col("batch_ts") > cut))
    stepwise = AN.upsert_current_state(AN.upsert_current_state(None, second), first).drop("_order")
    assert sorted(map(tuple, stepwise.collect()), key=repr) == sorted(
        map(tuple, AN.current_posting_state(records).collect()), key=repr)


def test_history_merge_in_any_order_equals_one(records):
    cut = records.agg(F.percentile_approx("batch_ts", 0.5)).first()[0]
    early, late = records.filter(F.col("batch_ts") <= cut), records.filter(F.col("batch_ts") > cut)
    whole = AN.posting_history_versions(records)
    for first, second in ((early, late), (late, early)):
        step = AN.merge_history(AN.merge_history(None, first), second, first)
        again = AN.merge_history(step, second, records)   # a re-landing changes nothing
        assert _rows(step) == _rows(whole) == _rows(again)


def test_a_history_is_not_merged_without_its_records(records):
    with pytest.raises(ValueError, match="stored"):
        AN.merge_history(AN.merge_history(None, records), records)


def test_a_late_capture_splits_a_version(spark):
    def captured(day, title):
        return rows.record(day, 0, ts=rows.T0 + timedelta(days=day), title=title)

    def job_rows(*given):
        raw = cleaning.with_details_flag(rows.raw_frame(spark, list(given)))
        return AN.job_records(cleaning.clean_postings(raw, cleaning.LINEAGE + ["details_present"]))

    stored = job_rows(captured(0, "A"), captured(2, "A"), captured(3, "B"))
    merged = AN.merge_history(AN.merge_history(None, stored), job_rows(captured(1, "C")), stored)
    assert [r["job_title"] for r in merged.orderBy("valid_from").collect()] == ["A", "C", "A", "B"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rank_in_sector_counts_larger_jobs(records):
    out = AN.applicants_rank_in_sector(records).toPandas()
    for _, g in out.groupby("sector"):
        for _, r in g.iterrows():
            assert r["sector_rank"] == 1 + int((g.applicant_count > r["applicant_count"]).sum())
            assert r["sector_jobs"] == len(g)


def test_lifespan_and_growth(records):
    pdf = records.filter(F.col("job_id").isNotNull()).toPandas()
    life = {r["job_id"]: r for r in AN.posting_lifespan(records).collect()}
    for jid, g in pdf.groupby("job_id"):
        assert life[jid]["captures"] == len(g) and life[jid]["days_seen"] == g.capture_date.nunique()
        assert life[jid]["max_applicants"] == g.applicant_count.max()
