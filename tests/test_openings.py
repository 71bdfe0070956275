"""Open jobs per hirer and week, and closing times, over made-up captures."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from hirelake.operators import openings as OP

RECORDS = "job_id long, hiring_team_name string, sector string, capture_date date, week_start date, batch_ts timestamp, batch_id long, record_pos int"
MONDAY = date(2024, 3, 4)


def frame(spark, rows):
    dated = [(j, h, s, MONDAY + timedelta(days=d)) for j, h, s, d in rows]
    return spark.createDataFrame([(j, h, s, d, d - timedelta(days=d.weekday()), datetime(d.year, d.month, d.day), k, 0) for k, (j, h, s, d) in enumerate(dated)], RECORDS)


def test_open_jobs_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(25)]), rng.choice(["A", "B", "C", "Unknown", "", "Not Available", None]), None, rng.randrange(90)) for _ in range(120)]
    spans = {}
    for job, hirer, _, day in rows:
        if job is not None and hirer in ("A", "B", "C"):
            spans.setdefault((hirer, job), []).append(day // 7)
    load = {}
    for (hirer, _), weeks in spans.items():
        for week in range(min(weeks), max(weeks) + 1):
            load[hirer, week] = load.get((hirer, week), 0) + 1
    expected = {(h, MONDAY + timedelta(days=7 * w), n, 1 + sum(m > n for (_, v), m in load.items() if v == w)) for (h, w), n in load.items()}
    assert {tuple(r) for r in OP.hirer_response_load(frame(spark, rows + rows[:9])).collect()} == expected


def test_closing_times_by_hand(spark):
    # Sector s: ages 0, 5, 5 and 9 days closed; 5 and 20 days still open on day 60.
    jobs = {1: (0, 0), 2: (1, 6), 3: (2, 7), 4: (0, 9), 5: (50, 55), 6: (40, 60)}
    rows = [(j, None, "s", d) for j, days in jobs.items() for d in days] + [(7, None, "s", 3), (7, None, None, 4), (8, None, "", 46), (None, None, "s", 1)]
    found = {(r.sector, r.days): (r.at_risk, r.closed, r.share_open) for r in OP.time_to_close_by_sector(frame(spark, rows)).collect()}
    first, second = 5 / 6, 5 / 6 * 3 / 5
    assert found == {("s", 0): (6, 1, pytest.approx(first)), ("s", 5): (5, 2, pytest.approx(second)), ("s", 9): (2, 1, pytest.approx(second / 2)), (None, 1): (1, 1, 0.0)}


def test_vacancy_flow_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(40)]), None, rng.choice(["s", "t", "", None]), rng.randrange(150)) for _ in range(130)]
    cluster = {j: j % 9 for j in range(40)}
    latest, seen, sector = max(r[3] for r in rows), {}, {}
    for k, (job, _, s, day) in enumerate(rows):
        if job is not None:
            seen.setdefault(job, []).append(day)
            sector[job] = max(sector.get(job, (-1, -1, None)), (day, k, s), key=lambda x: x[:2])
    group = {j: j for j in seen}
    for _ in seen:  # Merging pair by pair until nothing changes.
        for a in seen:
            for b in seen:
                if cluster[a] == cluster[b] and min(seen[a]) <= min(seen[b]) <= max(seen[a]) + 14:
                    group[a] = group[b] = min(group[a], group[b])
    opened, closed = {}, {}
    for g in set(group.values()):
        jobs = [j for j in seen if group[j] == g]
        s = max((sector[j] for j in jobs), key=lambda x: x[:2])[2]
        key = (s, min(min(seen[j]) for j in jobs) // 7)
        opened[key] = opened.get(key, 0) + 1
        last = max(max(seen[j]) for j in jobs)
        if latest - last > 14:
            closed[s, last // 7] = closed.get((s, last // 7), 0) + 1
    expected = set()
    for s in {s for s, _ in opened}:
        still = 0
        for week in range(min(w for v, w in opened if v == s), latest // 7 + 1):
            o, c = opened.get((s, week), 0), closed.get((s, week), 0)
            still += o - c
            expected.add((s, MONDAY + timedelta(days=7 * week), o, c, still))
    clusters = spark.createDataFrame(list(cluster.items()), "job_id long, cluster_id long")
    found = [tuple(r) for r in OP.vacancy_flow_by_week(frame(spark, rows), clusters).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert OP.vacancy_flow_by_week(frame(spark, rows).limit(0), clusters).count() == 0
