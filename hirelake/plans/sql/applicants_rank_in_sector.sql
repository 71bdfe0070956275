-- Each job's rank by latest applicant count within its sector.
WITH rec AS (
  SELECT DISTINCT batch_id, record_pos, job_category, batch_ts, landed_at,
         CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT' THEN details END AS d,
         CASE WHEN json_valid(hirer_infos) AND json_type(hirer_infos) = 'OBJECT' THEN hirer_infos END AS h,
         CASE WHEN json_valid(job_insights) AND json_type(job_insights) = 'OBJECT' THEN job_insights END AS i,
         CASE WHEN json_valid(skills) AND json_type(skills) = 'OBJECT' THEN skills END AS s
  FROM raw_postings),
flat AS (
  SELECT batch_id, record_pos, job_category, batch_ts, landed_at,
         (batch_ts AT TIME ZONE 'UTC')::DATE AS capture_date,
         trim(json_extract_string(d, '$.job_title'), ' ') AS job_title,
         trim(json_extract_string(d, '$.company_name'), ' ') AS company_name,
         trim(json_extract_string(d, '$.promoted_status'), ' ') AS promoted_status,
         trim(json_extract_string(d, '$.easy_apply_status'), ' ') AS easy_apply_status,
         trim(coalesce(json_extract_string(h, '$.hiring_team_name'), 'Unknown'), ' ') AS hiring_team_name,
         trim(coalesce(json_extract_string(h, '$.hirer_job_title'), 'Unknown'), ' ') AS raw_hirer_title,
         trim(json_extract_string(i, '$.jobID'), ' ') AS jobID,
         trim(json_extract_string(i, '$.remote_status'), ' ') AS remote_status,
         trim(json_extract_string(i, '$.job_type'), ' ') AS job_type,
         trim(json_extract_string(i, '$.company_size'), ' ') AS company_size,
         trim(json_extract_string(i, '$.sector'), ' ') AS sector,
         trim(json_extract_string(i, '$.stats'), ' ') AS stats,
         trim(json_extract_string(i, '$.skills'), ' ') AS expertise,
         trim(json_extract_string(i, '$.scrapping_date'), ' ') AS scrapping_date,
         CASE WHEN json_type(s, '$.skills') = 'ARRAY' THEN CAST(json_extract_string(s, '$.skills[*]') AS VARCHAR[]) END
           AS required_skills
  FROM rec),
clean AS (
  SELECT *,
         CASE WHEN regexp_full_match(jobID, '[0-9]+') THEN TRY_CAST(jobID AS BIGINT) END AS job_id,
         trim(regexp_replace(lower(raw_hirer_title), '[^a-z0-9 \t\n\r\f\v]', '', 'g'), ' ') AS hirer_job_title,
         CASE WHEN regexp_matches(stats, 'Reposted [0-9]+ [A-Za-z0-9_]+ ago ·') THEN 'Yes' ELSE 'No' END AS is_reposted,
         coalesce(nullif(regexp_extract(stats, 'Reposted ([0-9]+ [A-Za-z0-9_]+ ago) ·', 1), ''),
                  regexp_extract(stats, '· ([0-9]+ [A-Za-z0-9_]+ ago) ·', 1)) AS time_posted,
         regexp_extract(stats, '· ([0-9]+ applicants|Over 100 applicants)$', 1) AS applicants_text,
         list_filter(list_transform(coalesce(required_skills, []::VARCHAR[]),
                                    lambda x: regexp_replace(x, '(?i)^\s*and(\s+|$)', '')),
                     lambda x: x IS NULL OR x <> '') AS list_of_skills,
         lower(regexp_extract(stats, '(?s)· (.*?) ·', 1)) AS low_loc,
         regexp_extract(stats, '(?s)^(.*?) ·', 1) AS company
  FROM flat),
jobs AS (
  SELECT *,
         CASE WHEN applicants_text IS NULL THEN 0 WHEN contains(applicants_text, 'Over') THEN 100
              ELSE coalesce(TRY_CAST(nullif(regexp_extract(applicants_text, '([0-9]+)', 1), '') AS INTEGER), 0) END
           AS applicant_count,
         regexp_extract(low_loc, '^([\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}_\s\x{a0}]+?)(?:,|-| metropolitan area|$)', 1) AS city_run
  FROM clean),
postings AS (
  SELECT *,
         CASE WHEN low_loc IS NULL THEN NULL
              WHEN contains(low_loc, 'casablanca') AND contains(low_loc, 'metropolitan area') THEN 'Casablanca'
              WHEN city_run = '' THEN NULL
              ELSE array_to_string(list_transform(string_split(trim(regexp_replace(city_run, '[\s\x{a0}]+', ' ', 'g'), ' '), ' '),
                                                  lambda x: upper(left(x, 1)) || lower(substr(x, 2))), ' ') END AS city
  FROM jobs), descs AS (SELECT DISTINCT batch_id, record_pos,
         CASE WHEN json_valid(specific_description) AND json_type(specific_description) = 'OBJECT'
              THEN trim(json_extract_string(specific_description, '$.job_description'), ' ') END AS job_description
       FROM raw_postings),
exp AS (
  SELECT p.*, CASE WHEN regexp_full_match(dg, '[0-9]+') THEN TRY_CAST(dg AS INTEGER) END AS years
  FROM (SELECT p.*, d.job_description, regexp_extract(d.job_description,
          '(?i)(\p{Nd}+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(?:years|ans)', 1) AS dg
        FROM postings p JOIN descs d USING (batch_id, record_pos)) p), latest AS (SELECT job_id, arg_max_null(sector, (batch_ts, batch_id, record_pos)) AS sector,
                   arg_max_null(applicant_count, (batch_ts, batch_id, record_pos)) AS applicant_count
            FROM exp WHERE job_id IS NOT NULL GROUP BY job_id)
SELECT sector, job_id, applicant_count,
       CAST(rank() OVER (PARTITION BY sector ORDER BY applicant_count DESC) AS INTEGER) AS sector_rank,
       count(*) OVER (PARTITION BY sector) AS sector_jobs
FROM latest WHERE sector IS NOT NULL AND sector <> ''
