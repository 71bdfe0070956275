-- Records and jobs per (category, week), per category and overall.
WITH rec AS (SELECT DISTINCT batch_id, record_pos, job_category, batch_ts, job_insights FROM raw_postings),
ids AS (
  SELECT job_category,
         CAST(date_trunc('week', (batch_ts AT TIME ZONE 'UTC')::DATE) AS DATE) AS week_start,
         CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.jobID'), ' '), '[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(j, '$.jobID'), ' ') AS BIGINT) END AS job_id
  FROM (SELECT *, CASE WHEN json_valid(job_insights) THEN job_insights END AS j FROM rec) x)
SELECT CASE WHEN grouping(job_category, week_start) = 0 THEN 'category_week'
            WHEN grouping(job_category, week_start) = 1 THEN 'category' ELSE 'all' END AS rollup_level,
       job_category, week_start, count(*) AS records, count(DISTINCT job_id) AS jobs
FROM ids GROUP BY ROLLUP (job_category, week_start)
