-- Required years: the first digit run followed by Unicode whitespace and "years"/"ans".
WITH rec AS (SELECT DISTINCT batch_id, record_pos, specific_description FROM raw_postings),
d AS (
  SELECT batch_id, record_pos,
         regexp_extract(trim(CASE WHEN json_valid(specific_description)
                                  THEN json_extract_string(specific_description, '$.job_description') END, ' '),
                        '(?i)(\p{Nd}+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(?:years|ans)',
                        1) AS digits
  FROM rec)
SELECT batch_id, record_pos,
       CASE WHEN regexp_full_match(digits, '[0-9]+') THEN TRY_CAST(digits AS INTEGER) END AS years_experience
FROM d
