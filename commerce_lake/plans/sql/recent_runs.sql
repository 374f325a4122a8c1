-- The 50 most recently started runs with durations (open runs measured to 2026-09-15).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id
        ORDER BY logged_at DESC NULLS LAST, (status <> 'running') DESC NULLS LAST,
                 source_name DESC NULLS LAST, dag_id DESC NULLS LAST, run_date DESC NULLS LAST,
                 started_at DESC NULLS LAST, finished_at DESC NULLS LAST, status DESC NULLS LAST,
                 rows_extracted DESC NULLS LAST, rows_written DESC NULLS LAST,
                 error_message DESC NULLS LAST, watermark_from DESC NULLS LAST,
                 watermark_to DESC NULLS LAST) AS rn
    FROM run_events
),
run_state AS (
SELECT run_id, source_name, run_date, started_at,
       CASE WHEN status = 'running' THEN NULL ELSE finished_at END AS finished_at,
       status,
       coalesce(rows_extracted, 0)::INTEGER AS rows_extracted,
       coalesce(rows_written, 0)::INTEGER AS rows_written,
       left(error_message, 2000) AS error_message
FROM ranked WHERE rn = 1
)
SELECT run_id, source_name, status, rows_extracted, rows_written, started_at, finished_at,
       CASE WHEN d IS NULL THEN NULL ELSE sign(d) * ((2 * abs(d) + 1000000) // 2000000) END::BIGINT AS duration_seconds,
       error_message
FROM (SELECT *, (epoch_us(coalesce(finished_at, TIMESTAMPTZ '2026-09-15 00:00:00+00')) - epoch_us(started_at))::HUGEINT AS d
      FROM run_state)
ORDER BY started_at DESC NULLS LAST, run_id ASC NULLS LAST
LIMIT 50
