-- The five payloads of every distinct record parsed into flat, space-trimmed fields.
WITH rec AS (
  SELECT DISTINCT batch_id, record_pos,
         CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT' THEN details END AS d,
         CASE WHEN json_valid(hirer_infos) AND json_type(hirer_infos) = 'OBJECT' THEN hirer_infos END AS h,
         CASE WHEN json_valid(job_insights) AND json_type(job_insights) = 'OBJECT' THEN job_insights END AS i,
         CASE WHEN json_valid(skills) AND json_type(skills) = 'OBJECT' THEN skills END AS s,
         CASE WHEN json_valid(specific_description) AND json_type(specific_description) = 'OBJECT'
              THEN specific_description END AS j
  FROM raw_postings)
SELECT batch_id, record_pos,
       trim(json_extract_string(d, '$.job_title'), ' ') AS job_title,
       trim(json_extract_string(d, '$.company_name'), ' ') AS company_name,
       trim(json_extract_string(d, '$.location'), ' ') AS location,
       trim(json_extract_string(d, '$.promoted_status'), ' ') AS promoted_status,
       trim(json_extract_string(d, '$.easy_apply_status'), ' ') AS easy_apply_status,
       trim(coalesce(json_extract_string(h, '$.hiring_team_name'), 'Unknown'), ' ') AS hiring_team_name,
       trim(coalesce(json_extract_string(h, '$.hirer_job_title'), 'Unknown'), ' ') AS hirer_job_title,
       trim(json_extract_string(i, '$.jobID'), ' ') AS jobID,
       trim(json_extract_string(i, '$.remote_status'), ' ') AS remote_status,
       trim(json_extract_string(i, '$.job_type'), ' ') AS job_type,
       trim(json_extract_string(i, '$.company_size'), ' ') AS company_size,
       trim(json_extract_string(i, '$.sector'), ' ') AS sector,
       trim(json_extract_string(i, '$.skills'), ' ') AS expertise,
       trim(json_extract_string(i, '$.stats'), ' ') AS stats,
       trim(json_extract_string(i, '$.scrapping_date'), ' ') AS scrapping_date,
       trim(json_extract_string(i, '$.Other'), ' ') AS other,
       CASE WHEN json_type(s, '$.skills') = 'ARRAY' THEN CAST(json_extract_string(s, '$.skills[*]') AS VARCHAR[]) END
         AS required_skills,
       trim(json_extract_string(j, '$.job_description'), ' ') AS job_description
FROM rec
