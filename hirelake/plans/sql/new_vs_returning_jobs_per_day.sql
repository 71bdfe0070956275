-- New and returning jobs per capture day.
WITH rec AS (SELECT DISTINCT batch_id, record_pos, batch_ts, job_insights FROM raw_postings WHERE json_valid(job_insights)),
ids AS (
  SELECT DISTINCT (batch_ts AT TIME ZONE 'UTC')::DATE AS capture_date,
         TRY_CAST(trim(json_extract_string(job_insights, '$.jobID'), ' ') AS BIGINT) AS job_id
  FROM rec WHERE regexp_full_match(trim(json_extract_string(job_insights, '$.jobID'), ' '), '[0-9]+')),
firsts AS (SELECT job_id, min(capture_date) AS first_date FROM ids WHERE job_id IS NOT NULL GROUP BY job_id),
daily AS (
  SELECT i.capture_date, count(*) FILTER (WHERE i.capture_date = f.first_date) AS new_jobs,
         count(*) FILTER (WHERE i.capture_date > f.first_date) AS returning_jobs
  FROM ids i JOIN firsts f USING (job_id) GROUP BY i.capture_date)
SELECT capture_date, new_jobs, returning_jobs,
       CAST(sum(new_jobs) OVER (ORDER BY capture_date) AS BIGINT) AS cumulative_jobs
FROM daily
