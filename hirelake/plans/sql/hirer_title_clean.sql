-- Hirer titles reduced to lower-case ASCII letters, digits and whitespace.
WITH rec AS (SELECT DISTINCT batch_id, record_pos, hirer_infos FROM raw_postings)
SELECT batch_id, record_pos,
       trim(regexp_replace(lower(trim(coalesce(
              CASE WHEN json_valid(hirer_infos) THEN json_extract_string(hirer_infos, '$.hirer_job_title') END,
              'Unknown'), ' ')), '[^a-z0-9 \t\n\r\f\v]', '', 'g'), ' ') AS hirer_job_title
FROM rec
