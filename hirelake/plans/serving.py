"""Answering a table of dashboard requests in one distributed job.

Requests with equal filters are computed once.  For every combination of company,
city and job type that a request names, and every label asked about, the facts
become a small table of running totals over capture day and applicant count.  Any
date range with any applicant bounds is then the difference of four of its cells,
so the cost of a request does not depend on the number of facts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.warehouse import Warehouse
from hirelake.session import ship_by_value, staged

ship_by_value(sys.modules[__name__])

RANGE_RE = r"^([0-9]{2}/[0-9]{2}/[0-9]{4}) - ([0-9]{2}/[0-9]{2}/[0-9]{4})\z"
#: What requests may name, and the fact column that it must equal.
KEY = {"company": "company_name", "city": "city", "job_type": "job_type"}
FILTERS = [*KEY, "start", "end", "min_applicants", "max_applicants"]
#: The day of facts without a capture date: before every date range.
NO_DAY = -(2 ** 31)
TOTALS = "struct<days: array<int>, counts: array<int>, n: array<long>, s: array<long>>"


def given(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Requests with parsed bounds, ``status`` and ``reason``."""
    has_range = given("date_range")
    start = F.try_to_date(F.regexp_extract("date_range", RANGE_RE, 1), "MM/dd/yyyy")
    end = F.try_to_date(F.regexp_extract("date_range", RANGE_RE, 2), "MM/dd/yyyy")
    shaped = F.col("date_range").rlike(RANGE_RE)
    bad_range = has_range & ~F.coalesce(shaped & start.isNotNull() & end.isNotNull(), F.lit(False))
    bad_bounds = (F.col("min_applicants").isNotNull() & F.col("max_applicants").isNotNull()
                  & (F.col("min_applicants") > F.col("max_applicants")))
    reason = F.when(bad_range, "bad_date_range").when(bad_bounds, "min_above_max")
    return requests.select(
        "*",
        F.when(has_range, start).alias("_start"), F.when(has_range, end).alias("_end"),
        F.when(reason.isNull(), "ok").otherwise("invalid").alias("status"),
        reason.alias("reason"))


def running_totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Cells (day, applicants, n, s) to their distinct days and applicant counts, and
    the sums of n and s over all cells before each pair of places, row by row."""
    for cells in batches:
        rows = []
        for cell in cells:
            day, count, n, s = (np.asarray(cell.values.field(k), np.int64) for k in range(4))
            days, i = np.unique(day, return_inverse=True)
            counts, j = np.unique(count, return_inverse=True)
            totals = np.zeros((2, len(days) + 1, len(counts) + 1), np.int64)
            np.add.at(totals[0], (i + 1, j + 1), n)
            np.add.at(totals[1], (i + 1, j + 1), s)
            rows.append((days, counts, *totals.cumsum(1).cumsum(2).reshape(2, -1)))
        kinds = {"days": pa.int32(), "counts": pa.int32(), "n": pa.int64(), "s": pa.int64()}
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.StructArray.from_arrays([pa.array(c, pa.list_(k)) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))


def _in_range(totals: Column, name: str) -> Column:
    """The sum of ``name`` over the cells that a filter's ranges cover: a difference of four running totals."""
    def before(values: Column, bound: Column, inclusive: bool, default: Column) -> Column:
        return F.when(bound.isNull(), default).otherwise(F.size(F.filter(values, lambda x: (x <= bound) if inclusive else (x < bound))))

    days, counts = totals["days"], totals["counts"]
    first, low = before(days, F.col("start"), False, F.lit(0)), before(counts, F.col("min_applicants"), False, F.lit(0))
    last = F.greatest(first, before(days, F.col("end"), True, F.size(days)))
    high = F.greatest(low, before(counts, F.col("max_applicants"), True, F.size(counts)))
    width = F.size(counts) + 1

    def cell(i: Column, j: Column) -> Column:
        return F.get(totals[name], i * width + j)

    return cell(last, high) - cell(first, high) - cell(last, low) + cell(first, low)


def distinct_filters(checked: DataFrame) -> DataFrame:
    """request_id, its filters, and the ``leader``: the first request with the same filters."""
    valid = checked.filter(F.col("status") == "ok").select(
        "request_id", *[F.when(given(c), F.col(c)).otherwise("").alias(k) for k, c in zip(KEY, ["company", "location", "job_type"], strict=True)],
        F.unix_date("_start").alias("start"), F.unix_date("_end").alias("end"), "min_applicants", "max_applicants")
    leaders = valid.groupBy(*FILTERS).agg(F.min("request_id").alias("leader"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FILTERS])
    return staged(valid.join(leaders.toDF(*[f"_{c}" for c in FILTERS], "leader"), same).select("request_id", "leader", *FILTERS), "requests")


def answer_filters(facts: DataFrame, filters: DataFrame, labels: Column) -> DataFrame:
    """leader, facet, label, n and s: the number of facts and the sum of their applicants
    for every row of ``filters`` and every label of ``labels``, an array of (facet, label)
    of a fact.  Labels for which no fact passes have n = 0."""
    asked = staged(filters.select(*KEY).distinct(), "asked-keys")
    # Which of company, city and job type the requests name: at most eight combinations.
    shapes = [tuple(r) for r in asked.select(*[F.col(k) != "" for k in KEY]).distinct().collect()]
    keys = [F.when(reduce(lambda a, b: a & b, [given(c) for c, named in zip(KEY.values(), shape, strict=True) if named], F.lit(True)),
                   F.struct(*[(F.col(c) if named else F.lit("")).alias(k) for (k, c), named in zip(KEY.items(), shape, strict=True)])) for shape in shapes]
    day = F.coalesce(F.unix_date("capture_date"), F.lit(NO_DAY)).alias("day")
    found = facts.select("*", F.explode(labels).alias("_l")).select(*KEY.values(), "_l.*", day, "applicants")
    cells = found.groupBy(*KEY.values(), "facet", "label", "day", "applicants").agg(F.count(F.lit(1)).alias("n"), F.sum("applicants").alias("s"))
    keyed = (cells.withColumn("_k", F.explode(F.array_compact(F.array(*keys)) if keys else F.array())).drop(*KEY.values()).select("_k.*", "facet", "label", "day", "applicants", "n", "s")
             .join(asked, list(KEY), "left_semi").groupBy(*KEY, "facet", "label", "day", "applicants").agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    # Every asked key has all labels, if only with nothing to count.
    known = staged(found.select("facet", "label").distinct(), "labels")
    facets = [r["facet"] for r in known.select("facet").distinct().collect()]
    none = F.lit(None).cast("long")
    every = (asked.withColumn("facet", F.explode(F.array(*map(F.lit, facets)).cast("array<string>"))).join(known, "facet")
             .select(*KEY, "facet", "label", none.cast("int").alias("day"), none.cast("int").alias("applicants"), none.alias("n"), none.alias("s")))
    cell = F.when(F.col("day").isNotNull(), F.struct("day", "applicants", "n", "s"))
    tables = keyed.unionByName(every).groupBy(*KEY, "facet", "label").agg(F.collect_list(cell).alias("cells"))
    totals = staged(tables.select(*KEY, "facet", "label", F.arrow_udf(running_totals, TOTALS)("cells").alias("totals")), "running-totals")
    return totals.join(filters, list(KEY)).select("leader", "facet", "label", *[_in_range(F.col("totals"), c).alias(c) for c in ("n", "s")])


def serve_requests(w: Warehouse, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(answers, quarantine).  answers: request_id, status, matched_listings,
    avg_applicants.  quarantine: invalid requests with their reason."""
    checked = validate_requests(requests)
    led = distinct_filters(checked)
    filters = led.filter("request_id = leader").drop("request_id")
    whole = F.array(F.struct(F.lit("listings").alias("facet"), F.lit("").alias("label")))
    facts = staged(w.job_listings.select(*KEY.values(), "capture_date", "applicants"), "facts")
    sums = answer_filters(facts, filters, whole).join(led.select("leader", "request_id"), "leader")
    ok = F.col("status") == "ok"
    answers = checked.select("request_id", "status").join(sums, "request_id", "left").select(
        "request_id", "status", F.when(ok, F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("matched_listings"),
        F.when(ok & (F.col("n") > 0), F.try_divide(F.col("s"), F.col("n"))).cast("double").alias("avg_applicants"))
    quarantine = checked.filter(F.col("status") == "invalid").drop("_start", "_end", "status")
    return answers, quarantine
