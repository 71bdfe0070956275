"""Records without names of hiring-team members.  All names are made up."""

from __future__ import annotations

from hirelake import session
from hirelake.operators import sharing as SH

JOBS = "job_id long, job_title string, company_name string, city string, sector string, job_description string, hiring_team_name string"


def test_every_name_is_masked_everywhere(spark):
    people = ["Ann Lee", " Bo  Öz ", "Lee Bo", "Jo (HR)", "Unknown", "Not Available", "", None, "123", "A b c d e f"]
    rows = [(1, "Work with ANN\n LEE!", None, "", "x", "Joann Lee, Ann Leef, ann lee bo, bo öz.", "Ann Lee"),
            (2, "Unknown 123", "Jo (HR) Ltd", "Jo (HR)s", "Jo HR", "a B c d e f; a b c d e", " Bo  Öz "),
            (3, None, None, None, None, "Ann-Lee", "Unknown"), (4, "t", "c", "y", "s", "", "Ann Lee"), (5, "t", "c", "y", "s", None, "123"), (6, "t", "c", "y", "s", "d", "ann lee")]
    jobs, hirers = spark.createDataFrame(rows, JOBS), spark.createDataFrame([(p,) for p in people + people], "hiring_team_name string")
    found = {r.job_id: r for r in SH.shareable_postings(jobs, hirers, "key").collect()}
    assert tuple(found[1])[1:6] == ("Work with [person]!", None, "", "x", "Joann Lee, Ann Leef, [person], [person].")
    assert tuple(found[2])[1:6] == ("Unknown 123", "[person] Ltd", "Jo (HR)s", "Jo HR", "[person]; a b c d e")
    assert tuple(found[3])[1:] == (None, None, None, None, "Ann-Lee", None)
    assert found[1].hirer_ref == found[4].hirer_ref and len({found[k].hirer_ref for k in (1, 2, 6)}) == 3 and found[5].hirer_ref is None
    other = {r.job_id: r.hirer_ref for r in SH.shareable_postings(jobs, hirers, "another key").collect()}
    assert other[1] != found[1].hirer_ref


def test_the_key_is_made_once(spark, workdir):
    assert SH.stored_key(spark, f"{workdir}/key") == SH.stored_key(spark, f"{workdir}/key")


def test_long_lists_of_names_and_texts_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(session, "SHORT", 1)
    jobs = spark.createDataFrame([(k, f"Ask Ann Lee {k}", "c", "y", "s", "or Bo Oz", "Ann Lee") for k in range(9)], JOBS)
    shared = SH.shareable_postings(jobs, spark.createDataFrame([("Ann Lee",), ("Bo Oz",)], "hiring_team_name string"), "key")
    assert sorted((r.job_id, r.job_title, r.job_description) for r in shared.collect()) == [(k, f"Ask [person] {k}", "or [person]") for k in range(9)]
    shared.explain()
    assert "Broadcast" not in capsys.readouterr().out
