"""Builders for small raw-record rows.  Every value is made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from hirelake.schemas import RAW_RECORD

T0 = datetime(2024, 4, 8, 9, 0, 0)


def payloads(job_id="3800000001", title="Data Analyst", company="Acme", size="11-50 employees",
             sector="Research", remote="Hybrid", job_type="Full-time", hirer="Hirer 1",
             hirer_title="Talent-Lead!", stats="Acme · Rabat, Morocco · 2 weeks ago · 25 applicants",
             date="2024-04-08", skills=("SQL", "Python", "and Spark"), description="At least 3 years of SQL.",
             expertise="SQL, +8 more"):
    details = json.dumps({"job_title": title, "company_name": company, "location": "Rabat (Hybrid)",
                          "promoted_status": "Promoted", "easy_apply_status": "Easy Apply"})
    hirer_infos = json.dumps({"hiring_team_name": hirer, "hirer_job_title": hirer_title})
    insights = json.dumps({"jobID": job_id, "remote_status": remote, "job_type": job_type,
                           "company_size": size, "sector": sector, "skills": expertise, "stats": stats,
                           "scrapping_date": date, "Other": "Associate"})
    return {"details": details, "hirer_infos": hirer_infos, "job_insights": insights,
            "skills": json.dumps({"skills": list(skills)}),
            "specific_description": json.dumps({"job_description": description})}


def record(batch_id, pos, category="data", ts=T0, landed_delay_h=1.0, **kw):
    p = payloads(**kw) if "override" not in kw else kw["override"]
    return (batch_id, pos, category, ts, ts + timedelta(hours=landed_delay_h),
            f"raw/jobs/{category}/{ts:%Y/%m/%d}/{category}_{ts:%Y%m%dT%H%M%S}.json",
            p["details"], p["hirer_infos"], p["job_insights"], p["skills"], p["specific_description"])


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_RECORD)
