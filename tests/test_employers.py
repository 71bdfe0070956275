"""Employer identities over made-up names, whatever the order of batches."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.sql import functions as F

from hirelake.operators import employers as EM

NAMES = ["Société Générale", "SOCIETE  GENERALE", "Societe-Generale!", "Acme", "ACME", "acme.", "Acmé", "A.C.M.E", "!!!", "???", "=!!!", "株式会社", "Straße 5", "STRASSE 5", "x²", "x2"]


def frame(spark, names):
    return spark.createDataFrame([(n,) for n in names], "company_name string")


def test_canonical_names():
    assert EM.canonical_name(" Société-Générale, S.A. ") == "SOCIETE GENERALE S A"
    assert EM.canonical_name("?!") == "=?!" != EM.canonical_name("!?")


def test_ids_outlast_batches_in_any_order(spark, workdir):
    batches = [NAMES[:5], NAMES[4:11] + ["Acme", "Acme", "", None], NAMES[11:]]
    given = []
    for n, order in enumerate(itertools.islice(itertools.permutations(batches), 0, None, 3)):
        register, seen, ids = os.path.join(workdir, f"register-{n}"), [], {}
        for batch in order:
            seen += batch
            for r in EM.resolve_employers(frame(spark, seen), register).collect():
                assert ids.setdefault(r.company_name, r.employer_id) == r.employer_id
        given.append(ids)
        assert set(ids) == set(NAMES)
        for a, b in itertools.combinations(NAMES, 2):
            assert (ids[a] == ids[b]) == (EM.canonical_name(a) == EM.canonical_name(b)), (a, b)
    assert given[0] == given[1]
    best = {r.company_name: (r.employer_name, r.records) for r in EM.resolve_employers(frame(spark, seen), register).collect()}
    assert best["acme."] == ("Acme", 1) and best["Acme"][1] == 3 and best["SOCIETE  GENERALE"][0] == "SOCIETE  GENERALE"


@pytest.mark.parametrize("bits", [5])
def test_taken_ids_go_to_nobody_else(spark, workdir, bits):
    register, known = os.path.join(workdir, "small"), {}
    for last in (8, 20):
        keys = spark.range(last).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("employer_key"))
        ids = {r.employer_key: r.employer_id for r in EM.register_employers(spark, keys, register, bits).collect()}
        assert len(ids) == last == len(set(ids.values())) and known.items() <= ids.items()
        known = ids
