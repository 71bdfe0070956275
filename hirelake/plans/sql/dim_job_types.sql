-- Distinct non-empty job types.
WITH v AS (
  SELECT trim(CASE WHEN json_valid(job_insights) THEN json_extract_string(job_insights, '$.job_type') END, ' ') AS job_type
  FROM raw_postings)
SELECT DISTINCT job_type FROM v WHERE job_type <> ''
