-- One row per landed batch: size, repeat landings, delay and failures.
WITH rows AS (
  SELECT *, json_valid(job_insights) AS ok,
         json_valid(job_insights) AND json_type(job_insights) = 'OBJECT' AS obj
  FROM raw_postings),
rec AS (
  SELECT batch_id, record_pos, count(*) AS n, any_value(job_category) AS job_category,
         any_value(batch_ts) AS batch_ts, any_value(landed_at) AS landed_at,
         bool_or(obj AND json_extract(job_insights, '$.error') IS NULL AND json_extract(job_insights, '$.error2') IS NULL
                 AND coalesce(json_extract_string(job_insights, '$.jobID'), '') = '') AS blank,
         bool_or(NOT ok OR (obj AND (json_extract(job_insights, '$.error') IS NOT NULL
                                     OR json_extract(job_insights, '$.error2') IS NOT NULL))) AS bad
  FROM rows GROUP BY batch_id, record_pos)
SELECT batch_id, any_value(job_category) AS job_category, min(batch_ts) AT TIME ZONE 'UTC' AS batch_ts, min(landed_at) AT TIME ZONE 'UTC' AS landed_at,
       count(*) AS records, CAST(sum(n) AS BIGINT) AS landed_rows,
       CAST(sum(n) // count(*) AS BIGINT) AS landings,
       (epoch_us(min(landed_at)) - epoch_us(min(batch_ts))) / 3600000000.0 AS delay_hours,
       count(*) FILTER (WHERE blank) AS blank_job_ids,
       count(*) FILTER (WHERE bad) AS insights_errors,
       (epoch_us(min(landed_at)) - epoch_us(min(batch_ts))) / 3600000000.0 > 48 AS late
FROM rec GROUP BY batch_id
