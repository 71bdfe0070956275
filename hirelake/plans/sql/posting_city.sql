-- Normalised city from the stats-line location (text between the first two separators).
WITH rec AS (SELECT DISTINCT batch_id, record_pos, job_insights FROM raw_postings),
loc AS (
  SELECT batch_id, record_pos,
         lower(regexp_extract(trim(CASE WHEN json_valid(job_insights)
                                        THEN json_extract_string(job_insights, '$.stats') END, ' '),
                              '(?s)· (.*?) ·', 1)) AS low
  FROM rec),
run AS (
  SELECT batch_id, record_pos, low,
         regexp_extract(low, '^([\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}_\s\x{a0}]+?)(?:,|-| metropolitan area|$)', 1) AS r
  FROM loc),
words AS (
  SELECT batch_id, record_pos, low, r,
         trim(regexp_replace(r, '[\s\x{a0}]+', ' ', 'g'), ' ') AS w
  FROM run)
SELECT batch_id, record_pos,
       CASE WHEN low IS NULL THEN NULL
            WHEN contains(low, 'casablanca') AND contains(low, 'metropolitan area') THEN 'Casablanca'
            WHEN r = '' THEN NULL
            ELSE array_to_string(list_transform(string_split(w, ' '),
                                                lambda x: upper(left(x, 1)) || lower(substr(x, 2))), ' ') END AS city
FROM words
