-- Per bar batch merged in arrival order: deduplicated source rows, matched and inserted rows.
WITH batches AS (
  SELECT batch_id, max(run_date) AS run_date,
         CAST(row_number() OVER (ORDER BY min(ingested_at), batch_id) AS INTEGER) AS merge_order
  FROM bar_responses GROUP BY batch_id
),
src AS (
  SELECT DISTINCT batch_id, ticker, run_date AS snapshot_date
  FROM (SELECT batch_id, ticker, run_date, unnest(json_extract(payload, '$.results[*]')) AS e
        FROM bar_responses
        WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
          AND json_type(payload, '$.results') = 'ARRAY')
),
flagged AS (
  SELECT s.batch_id, b.run_date, b.merge_order,
         b.merge_order > min(b.merge_order) OVER (PARTITION BY s.ticker, s.snapshot_date) AS matched
  FROM src s JOIN batches b USING (batch_id)
)
SELECT batch_id, run_date, merge_order, count(*) AS source_rows,
       count(*) FILTER (WHERE matched) AS matched_rows,
       count(*) FILTER (WHERE NOT matched) AS inserted_rows
FROM flagged GROUP BY batch_id, run_date, merge_order
