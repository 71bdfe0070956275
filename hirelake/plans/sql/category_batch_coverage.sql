-- Collection volume of every configured category and of categories seen only in the data.
WITH stats AS (
  SELECT job_category, count(DISTINCT batch_id) AS batches,
         count(DISTINCT (batch_id, record_pos)) AS records, max(batch_ts) AT TIME ZONE 'UTC' AS last_capture_ts,
         count(DISTINCT CASE WHEN (batch_ts AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-06-30'
                             THEN (batch_ts AT TIME ZONE 'UTC')::DATE END) AS active_days
  FROM raw_postings GROUP BY job_category)
SELECT coalesce(c.job_category, s.job_category) AS job_category, c.active,
       coalesce(s.batches, 0) AS batches, coalesce(s.records, 0) AS records, s.last_capture_ts,
       CAST(122 - coalesce(s.active_days, 0) AS INTEGER) AS idle_days
FROM search_categories c FULL OUTER JOIN stats s ON c.job_category = s.job_category
