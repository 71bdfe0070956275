-- Stats-line parts of every distinct raw record.
WITH rec AS (SELECT DISTINCT batch_id, record_pos, job_insights FROM raw_postings),
flat AS (
  SELECT batch_id, record_pos,
         trim(CASE WHEN json_valid(job_insights) THEN json_extract_string(job_insights, '$.stats') END, ' ') AS stats
  FROM rec),
parts AS (
  SELECT batch_id, record_pos, stats,
         regexp_extract(stats, 'Reposted ([0-9]+ [A-Za-z0-9_]+ ago) ·', 1) AS repost,
         regexp_extract(stats, '· ([0-9]+ applicants|Over 100 applicants)$', 1) AS applicants
  FROM flat)
SELECT batch_id, record_pos,
       regexp_extract(stats, '(?s)^(.*?) ·', 1) AS company,
       regexp_extract(stats, '(?s)· (.*?) ·', 1) AS stats_location,
       CASE WHEN regexp_matches(stats, 'Reposted [0-9]+ [A-Za-z0-9_]+ ago ·') THEN 'Yes' ELSE 'No' END AS is_reposted,
       coalesce(nullif(repost, ''), regexp_extract(stats, '· ([0-9]+ [A-Za-z0-9_]+ ago) ·', 1)) AS time_posted,
       applicants,
       CASE WHEN applicants IS NULL THEN 0
            WHEN contains(applicants, 'Over') THEN 100
            ELSE coalesce(TRY_CAST(nullif(regexp_extract(applicants, '([0-9]+)', 1), '') AS INTEGER), 0) END
         AS applicant_count
FROM parts
