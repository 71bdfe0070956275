-- Applicant counts at each job's first and last capture.
WITH rec AS (SELECT DISTINCT batch_id, record_pos, batch_ts,
                    CASE WHEN json_valid(job_insights) THEN job_insights END AS j FROM raw_postings),
f AS (
  SELECT batch_id, record_pos, batch_ts,
         trim(json_extract_string(j, '$.jobID'), ' ') AS job_text,
         regexp_extract(trim(json_extract_string(j, '$.stats'), ' '),
                        '· ([0-9]+ applicants|Over 100 applicants)$', 1) AS applicants
  FROM rec),
jobs AS (
  SELECT TRY_CAST(job_text AS BIGINT) AS job_id, batch_ts, batch_id, record_pos,
         CASE WHEN applicants IS NULL THEN 0 WHEN contains(applicants, 'Over') THEN 100
              ELSE coalesce(TRY_CAST(nullif(regexp_extract(applicants, '([0-9]+)', 1), '') AS INTEGER), 0) END AS n
  FROM f WHERE regexp_full_match(job_text, '[0-9]+')),
agg AS (
  SELECT job_id, arg_min(n, (batch_ts, batch_id, record_pos)) AS first_count,
         arg_max(n, (batch_ts, batch_id, record_pos)) AS last_count,
         arg_min((batch_ts AT TIME ZONE 'UTC')::DATE, (batch_ts, batch_id, record_pos)) AS d0,
         arg_max((batch_ts AT TIME ZONE 'UTC')::DATE, (batch_ts, batch_id, record_pos)) AS d1,
         count(*) AS captures
  FROM jobs WHERE job_id IS NOT NULL GROUP BY job_id)
SELECT job_id, first_count, last_count, last_count - first_count AS growth,
       CAST(d1 - d0 AS INTEGER) AS days, captures
FROM agg WHERE captures >= 2
