-- Distinct non-empty expertise strings, unsplit.
WITH v AS (
  SELECT trim(CASE WHEN json_valid(job_insights) THEN json_extract_string(job_insights, '$.skills') END, ' ') AS expertise
  FROM raw_postings)
SELECT DISTINCT expertise FROM v WHERE expertise <> ''
