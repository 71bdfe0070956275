"""Keyword relevance and unlisted skills against plain Python, on made-up jobs."""

from __future__ import annotations

import math
import random

import pytest

from hirelake import session
from hirelake.operators import search as SE

JOBS = "job_id long, job_title string, job_description string"


def test_words_of_texts():
    assert SE.search_terms("Ingénieur DATA-2, étude C++") == ["ingenieur", "data", "2", "etude", "c"]
    assert SE.skill_words("Node.js / C++ café") == ["node", "js", "c++", "café"]
    assert SE.skill_words("NODE JS") == SE.skill_words("Node.js") and SE.skill_words(" .,") == []


def test_relevance_matches_plain_formula(spark):
    rng = random.Random(2)
    words = ["data", "Données", "nurse", "sql", "sale", "x"]
    jobs = [(k, rng.choice([None, "", "Data nurse"]), " ".join(rng.choices(words, k=rng.randrange(12)))) for k in range(40)] + [(40, None, None)]
    wanted = {"a": "data DONNEES data", "b": "Nurse, sql", "c": "", "d": "unseen"}
    terms = {k: SE.search_terms(f"{t or ''} {d or ''}") for k, t, d in jobs}
    mean = sum(map(len, terms.values())) / len(terms)
    expected = {}
    for category, keywords in wanted.items():
        for term in set(SE.search_terms(keywords)):
            n = sum(term in t for t in terms.values())
            for job, held in terms.items():
                if f := held.count(term):
                    score = math.log(1 + (len(jobs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(held) / mean)
                    expected[category, job] = expected.get((category, job), 0) + score
    searches = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("a", 40)], "job_category string, job_id long")
    found = SE.search_relevance(spark.createDataFrame(list(wanted.items()), "job_category string, keywords string"), spark.createDataFrame(jobs, JOBS), searches).collect()
    assert {(r.job_category, r.job_id): r.score for r in found} == pytest.approx(expected) and len(found) == len(expected)
    assert {(r.job_category, r.job_id) for r in found if r.found_by_search} == {("a", 1), ("b", 2)} & set(expected)


def test_unlisted_skills_match_plain_search(spark):
    rng = random.Random(5)
    parts = ["Node", "js", "C", "C++", "data", "science", "and", "R"]
    phrase = lambda low, high: rng.choice([" ", "-", ". "]).join(rng.choices(parts, k=rng.randint(low, high)))
    rows = [(rng.choice([None, *range(30)]), rng.choice([None, [], [phrase(1, 2), phrase(1, 6), "..."]]), rng.choice([None, "", phrase(1, 40), phrase(20, 60)])) for _ in range(80)]
    rows += [(31, ["Node.js", None], "C++ data"), (32, ["c++"], "We use NODE JS, not C"), (33, None, "C++ data")]
    listed, texts = {}, {}
    for job, skills, text in rows:
        if job is not None:
            listed.setdefault(job, set()).update({" ".join(SE.skill_words(s)) for s in skills or [] if s} - {""})
            texts.setdefault(job, []).append(f" {' '.join(SE.skill_words(text or ''))} ")
    known = {s: sum(s in mine for mine in listed.values()) for s in set().union(*listed.values())}
    expected = {(job, s, n) for job in texts for s, n in known.items() if s not in listed[job] and any(f" {s} " in t for t in texts[job])}
    found = [tuple(r) for r in SE.unlisted_skills(spark.createDataFrame(rows, "job_id long, list_of_skills array<string>, job_description string")).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert any(len(s.split()) > SE.PHRASE for _, s, _ in expected)


def test_only_places_that_begin_a_known_phrase_are_looked_up(spark, workdir, capsys):
    spark.createDataFrame([("data science",), ("sql",)], "phrase string").write.parquet(f"{workdir}/known")
    texts = spark.createDataFrame([(1, "big data science and data sql".split()), (2, ["science"])], "id long, words array<string>")
    found = SE.naming(texts, "id", spark.read.parquet(f"{workdir}/known"))
    assert {tuple(r) for r in found.select("id", "phrase").collect()} == {(1, "data science"), (1, "sql")}
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_unlisted_skills_with_more_known_ones_than_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(session, "SHORT", 0)
    test_unlisted_skills_match_plain_search(spark)


def test_no_description_is_shuffled(spark, monkeypatch, capsys):
    made = {}
    monkeypatch.setattr(SE, "staged", lambda df, name: made.setdefault(name, df) and session.staged(df, name))
    # Made up for the test.
    rows = spark.createDataFrame([(1, ["SQL"], "Python and SQL"), (2, ["Python"], "Python and SQL")], "job_id long, list_of_skills array<string>, job_description string")
    assert {tuple(r) for r in SE.unlisted_skills(rows).collect()} == {(1, "python", 1), (2, "sql", 1)}
    made["description-words"].explain()
    assert "Exchange" not in capsys.readouterr().out
