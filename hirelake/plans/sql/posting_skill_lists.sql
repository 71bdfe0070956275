-- Skill lists without a leading conjunction word or empty items; never NULL.
WITH rec AS (
  SELECT DISTINCT batch_id, record_pos,
         CASE WHEN json_valid(skills) AND json_type(skills) = 'OBJECT' AND json_type(skills, '$.skills') = 'ARRAY'
              THEN CAST(json_extract_string(skills, '$.skills[*]') AS VARCHAR[]) END AS items
  FROM raw_postings)
SELECT batch_id, record_pos,
       list_filter(list_transform(coalesce(items, []::VARCHAR[]),
                                  lambda x: regexp_replace(x, '(?i)^\s*and(\s+|$)', '')),
                   lambda x: x IS NULL OR x <> '') AS list_of_skills
FROM rec
