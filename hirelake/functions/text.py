"""Text rules for postings, as native Spark Column expressions.

Everything here runs inside whole-stage code generation or the JVM's regex
engine; no Python worker is involved.  Patterns use Java regex syntax.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOT = "·"  # the separator of the stats line, U+00B7 MIDDLE DOT

# Patterns of the stats line "company · location · [Reposted ]N unit ago[ · N applicants]".
# (?s) lets '.' cross line breaks so embedded newlines do not hide a segment.
COMPANY_RE = rf"(?s)^(.*?) {DOT}"
LOCATION_RE = rf"(?s){DOT} (.*?) {DOT}"
REPOST_RE = rf"Reposted ([0-9]+ [A-Za-z0-9_]+ ago) {DOT}"
AGE_RE = rf"{DOT} ([0-9]+ [A-Za-z0-9_]+ ago) {DOT}"
APPLICANTS_RE = rf"{DOT} ([0-9]+ applicants|Over 100 applicants)\z"

# Required experience: digits, Unicode whitespace, then "years" or "ans" in any case.
EXPERIENCE_RE = r"(?iU)(\d+)\s+(?:years|ans)"

# City: the leading run of letters, digits, underscores and whitespace before
# ',', '-', ' metropolitan area' or the end of the lower-cased location.
CITY_RE = r"(?U)^([\w\s]+?)(?:,|-| metropolitan area|\z)"

# Hirer titles keep only ASCII letters, digits and ASCII whitespace.
TITLE_JUNK_RE = "[^a-z0-9 \t\n\r\f\u000b]"

# A leading conjunction word in a skill item.
LEADING_AND_RE = r"(?iU)^\s*and(?:\s+|\z)"

ASCII_DIGITS_RE = r"^[0-9]+\z"
UNICODE_EDGE_SPACE_RE = r"(?U)^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Remove U+0020 spaces at both ends; tabs, newlines and no-break spaces stay."""
    return F.btrim(_c(col), F.lit(" "))


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode whitespace at both ends."""
    return F.regexp_replace(_c(col), UNICODE_EDGE_SPACE_RE, "")


def stats_company(stats: Column | str) -> Column:
    return F.regexp_extract(_c(stats), COMPANY_RE, 1)


def stats_location(stats: Column | str) -> Column:
    return F.regexp_extract(_c(stats), LOCATION_RE, 1)


def stats_is_reposted(stats: Column | str) -> Column:
    """'Yes' when the stats line shows a repost age, else 'No' (also for NULL)."""
    return F.when(_c(stats).rlike(REPOST_RE), F.lit("Yes")).otherwise(F.lit("No"))


def stats_time_posted(stats: Column | str) -> Column:
    """The repost age when present, otherwise the plain age, otherwise ''."""
    s = _c(stats)
    return F.coalesce(F.nullif(F.regexp_extract(s, REPOST_RE, 1), F.lit("")), F.regexp_extract(s, AGE_RE, 1))


def stats_applicants(stats: Column | str) -> Column:
    """'N applicants' or 'Over 100 applicants' ending the line, else ''."""
    return F.regexp_extract(_c(stats), APPLICANTS_RE, 1)


def applicant_count(applicants: Column | str) -> Column:
    """Applicant text to a number: NULL gives 0, 'Over …' gives 100, else the
    first digit run, else 0.  '1 applicant' and unknown counts become 0."""
    a = _c(applicants)
    digits = F.regexp_extract(a, "([0-9]+)", 1).try_cast("int")
    return (F.when(a.isNull(), F.lit(0))
            .when(a.contains("Over"), F.lit(100))
            .otherwise(F.coalesce(digits, F.lit(0))))


def experience_years(text: Column | str) -> Column:
    """Years in the first 'N years' / 'N ans' match; NULL when absent, not
    ASCII digits, or beyond the int range."""
    digits = F.regexp_extract(_c(text), EXPERIENCE_RE, 1)
    return F.when(digits.rlike(ASCII_DIGITS_RE), digits.try_cast("int"))


def city_from_location(location: Column | str) -> Column:
    """Normalised city of a stats-line location; NULL when the text does not
    start with a plain run of words."""
    low = F.lower(_c(location))
    run = F.regexp_extract(low, CITY_RE, 1)
    # regexp_extract gives '' both for "no match" and for an empty group; the
    # group is never empty, so '' means no match.
    words = F.trim(F.regexp_replace(run, r"(?U)\s+", " "))
    normal = F.when(run != "", F.initcap(words))
    casablanca = low.contains("casablanca") & low.contains("metropolitan area")
    return F.when(low.isNull(), F.lit(None)).when(casablanca, F.lit("Casablanca")).otherwise(normal)


def clean_hirer_title(title: Column | str) -> Column:
    """Lower-case and keep ASCII letters, digits and whitespace; trim spaces."""
    return trim_spaces(F.regexp_replace(F.lower(_c(title)), TITLE_JUNK_RE, ""))


def clean_skill_list(skills: Column | str) -> Column:
    """Drop a leading 'and' word from each item, then drop empty items.
    Order and repeats are kept; NULL gives an empty list."""
    stripped = F.transform(F.coalesce(_c(skills), F.array().cast("array<string>")),
                           lambda s: F.regexp_replace(s, LEADING_AND_RE, ""))
    return F.filter(stripped, lambda s: s.isNull() | (s != ""))


def legacy_skill_list(skills: Column | str) -> Column:
    """The original dashboard's skills cleaning, defects included.

    The list is written as compact JSON text, apostrophes become double
    quotes and the text is parsed again (failure gives an empty list).  Items
    equal to 'and' in lower case are dropped, every lower-case 'and' is
    deleted from the rest, and items are stripped; empty items stay.
    """
    text = F.regexp_replace(F.to_json(_c(skills)), "'", '"')
    reparsed = F.from_json(text, "array<string>", {"allowSingleQuotes": "false"})
    base = F.coalesce(reparsed, F.array().cast("array<string>"))
    kept = F.filter(base, lambda s: F.lower(s).isNull() | (F.lower(s) != "and"))
    return F.transform(kept, lambda s: strip_unicode(F.replace(s, F.lit("and"), F.lit(""))))


def digits_to_long(text: Column | str) -> Column:
    """Text of ASCII digits to a 64-bit integer; NULL for blank, signed,
    spaced, non-digit or out-of-range text."""
    t = _c(text)
    return F.when(t.rlike(ASCII_DIGITS_RE), t.try_cast("bigint"))


def monday_of(date_col: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _c(date_col)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_c(ts), F.current_timezone()))
