-- One row per company name (NULL included) with the size of its first posting in load order.
WITH rec AS (
  SELECT DISTINCT batch_id, record_pos, batch_ts, landed_at,
         CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT' THEN details END AS d,
         CASE WHEN json_valid(job_insights) AND json_type(job_insights) = 'OBJECT' THEN job_insights END AS i
  FROM raw_postings),
flat AS (
  SELECT batch_id, record_pos, batch_ts, landed_at,
         trim(json_extract_string(d, '$.company_name'), ' ') AS company_name,
         trim(json_extract_string(i, '$.company_size'), ' ') AS company_size
  FROM rec)
SELECT company_name,
       arg_min(company_size, (landed_at, batch_ts, batch_id, record_pos)) AS company_size,
       arg_min(batch_ts, (landed_at, batch_ts, batch_id, record_pos)) AT TIME ZONE 'UTC' AS first_seen_ts
FROM flat WHERE company_size IS NOT NULL GROUP BY company_name
