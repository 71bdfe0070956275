"""Properties: results do not depend on partitioning or input order, and
filters never remove a dimension group (inputs generated by hypothesis are made
up for the tests)."""

from __future__ import annotations

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hirelake.operators import analytics as AN
from hirelake.operators import cleaning
from hirelake.operators.warehouse import build_warehouse
from hirelake.plans import reports as R
from tests.rows import T0, raw_frame, record

COMPANIES = ["Acme", "Beta", " Gamma ", ""]
STATS = ["{c} · Rabat, Morocco · 2 weeks ago · 25 applicants",
         "{c} · Fès · Reposted 3 days ago · Over 100 applicants",
         "{c} · 1 day ago"]

row = st.tuples(st.integers(0, 3), st.integers(0, 5), st.sampled_from(COMPANIES), st.sampled_from(STATS),
                st.sampled_from(["3800000001", "3800000002", "", "38x"]), st.just(0))


def _raw(spark, rows):
    """One record per (batch, position): rows sharing that key are copies."""
    first = {}
    for r in rows:
        first.setdefault((r[0], r[1]), r)
    built = []
    for batch, pos, company, stats, job, day in first.values():
        built.append(record(batch, pos, ts=T0 + timedelta(days=batch * 3), company=company,
                            stats=stats.format(c=company.strip() or "X"), job_id=job))
    return raw_frame(spark, built)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@settings(max_examples=4, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25))
def test_partitioning_and_order_do_not_change_results(spark, rows):
    raw = _raw(spark, rows)
    shuffled = raw.repartition(5).orderBy("record_pos")
    for fn in (lambda r: AN.current_posting_state(AN.job_records(cleaning.clean_with_lineage(r))),
               lambda r: build_warehouse(cleaning.clean_with_lineage(r)).companies.drop("first_seen"),
               lambda r: R.jobs_by_company(build_warehouse(cleaning.clean_with_lineage(r)))):
        assert _rows(fn(raw)) == _rows(fn(shuffled))
    # copies of landed rows change nothing
    assert _rows(cleaning.clean_postings(cleaning.distinct_records(raw.unionAll(raw)))) == _rows(
        cleaning.clean_postings(cleaning.distinct_records(raw)))


@settings(max_examples=4, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25), st.sampled_from(COMPANIES + ["nobody"]))
def test_filters_keep_every_group(spark, rows, company):
    w = build_warehouse(cleaning.clean_with_lineage(_raw(spark, rows)))
    f = R.Filters(company=company.strip() or None)
    assert R.jobs_by_company(w, f).count() == w.companies.count()
    assert R.jobs_by_location(w, f).count() == w.locations.count()
    assert R.avg_applicants_by_sector(w, f).count() == R.avg_applicants_by_sector(w).count()
