"""Column rules on literal cases, including odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelake.functions import json as J
from hirelake.functions import text as X


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


STATS = "Acme · Rabat, Morocco · Reposted 2 weeks ago · 25 applicants"


@pytest.mark.parametrize("stats, company, loc, rep, age, apps, count", [
    (STATS, "Acme", "Rabat, Morocco", "Yes", "2 weeks ago", "25 applicants", 25),
    ("Acme · Fès · 3 days ago · Over 100 applicants", "Acme", "Fès", "No", "3 days ago", "Over 100 applicants", 100),
    ("Acme · Fès · 3 days ago · 1 applicant", "Acme", "Fès", "No", "3 days ago", "", 0),
    ("Acme · 3 days ago · 7 applicants", "Acme", "3 days ago", "No", "3 days ago", "7 applicants", 7),
    ("no separators", "", "", "No", "", "", 0),
    (None, None, None, "No", None, None, 0),
])
def test_stats_parts(spark, stats, company, loc, rep, age, apps, count):
    assert one(spark, X.stats_company, stats) == company
    assert one(spark, X.stats_location, stats) == loc
    assert one(spark, X.stats_is_reposted, stats) == rep
    assert one(spark, X.stats_time_posted, stats) == age
    assert one(spark, X.stats_applicants, stats) == apps
    assert one(spark, lambda c: X.applicant_count(X.stats_applicants(c)), stats) == count


@pytest.mark.parametrize("text, years", [
    ("At least 3 years of SQL.", 3),
    ("minimum 4 ans", 4),
    ("3-5 years", 5),
    ("5+ years", None),
    ("1 year", None),
    ("10 answers", 10),
    ("2 YEARS then 9 years", 2),
    ("7\n\tans", 7),
    ("٣ years", None),
    ("99999999999 years", None),
    (None, None),
])
def test_experience(spark, text, years):
    assert one(spark, X.experience_years, text) == years


@pytest.mark.parametrize("loc, city", [
    ("Rabat, Rabat-Salé-Kénitra, Morocco", "Rabat"),
    ("EL  JADIDA, Morocco", "El Jadida"),
    ("Tangier Metropolitan Area", "Tangier"),
    ("Casablanca Metropolitan Area", "Casablanca"),
    ("Greater Casablanca metropolitan area", "Casablanca"),
    ("Fès, Fès-Meknès, Morocco", "Fès"),
    ("Casablanca-Settat, Morocco", "Casablanca"),
    ("Morocco (Remote)", None),
    ("M'diq, Tanger", None),
    (" , x", ""),
    ("", None),
    (None, None),
])
def test_city(spark, loc, city):
    assert one(spark, X.city_from_location, loc) == city


@pytest.mark.parametrize("title, clean", [
    ("Chargée RH | IT", "charge rh  it"),
    ("Talent-Lead! \U0001F680", "talentlead"),
    ("Unknown", "unknown"),
    ("مدير", ""),
])
def test_hirer_title(spark, title, clean):
    assert one(spark, X.clean_hirer_title, title) == clean


@pytest.mark.parametrize("items, clean, legacy", [
    (["SQL", "Python", "and Spark"], ["SQL", "Python", "Spark"], ["SQL", "Python", "Spark"]),
    (["Pandas", "Branding"], ["Pandas", "Branding"], ["Pas", "Bring"]),
    (["Research and Development", "and", "Excel"], ["Research and Development", "Excel"],
     ["Research  Development", "Excel"]),
    (["Esprit d'équipe"], ["Esprit d'équipe"], []),
    ([""], [], [""]),
    (["AND  Kafka", " and"], ["Kafka"], ["AND  Kafka", ""]),
    (None, [], []),
])
def test_skill_lists(spark, items, clean, legacy):
    assert one(spark, X.clean_skill_list, items, "array<string>") == clean
    assert one(spark, X.legacy_skill_list, items, "array<string>") == legacy


@pytest.mark.parametrize("text, value", [
    ("3900000001", 3900000001), ("", None), (" 12", None), ("-5", None), ("12a", None),
    ("99999999999999999999", None), (None, None),
])
def test_digits_to_long(spark, text, value):
    assert one(spark, X.digits_to_long, text) == value


def test_monday_and_utc_date(spark):
    df = spark.sql("select timestamp'2024-03-03 23:30:00' as t")
    row = df.select(X.utc_date("t").alias("d"), X.monday_of(X.utc_date("t")).alias("m")).first()
    assert str(row["d"]) == "2024-03-03" and str(row["m"]) == "2024-02-26"


@pytest.mark.parametrize("text, valid, obj", [
    ('{"a": 1}', True, True), ('{"a": 1', False, False), ('{"a":1} trailing', False, False),
    ("{'a': 1}", False, False), ('[1, 2]', True, False), ('"s"', True, False), ("null", True, False),
    ("  {\n} ", True, True),
])
def test_json_validity(spark, text, valid, obj):
    assert one(spark, J.is_valid_json, text) is valid
    assert one(spark, J.is_json_object, text) is obj


def test_unwrap_layers(spark):
    assert one(spark, J.unwrap_string, '"[1,2]"') == "[1,2]"
    assert one(spark, J.unwrap_string, '"\\"x\\""') == '"x"'
    assert one(spark, J.unwrap_string, "[1, 2]") == "[1,2]"
