-- Distinct non-empty sectors.
WITH v AS (
  SELECT trim(CASE WHEN json_valid(job_insights) THEN json_extract_string(job_insights, '$.sector') END, ' ') AS sector
  FROM raw_postings)
SELECT DISTINCT sector FROM v WHERE sector <> ''
