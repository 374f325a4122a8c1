-- Hours since each source's last run at 2026-09-15 00:00 UTC, with a traffic-light status.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_name
        ORDER BY updated_at DESC NULLS LAST, last_run_at DESC NULLS LAST, last_watermark DESC NULLS LAST) AS rn
    FROM mark_updates
),
current_marks AS (SELECT * FROM ranked WHERE rn = 1)
SELECT source_name, last_run_at, last_watermark,
       (sign((epoch_us(TIMESTAMPTZ '2026-09-15 00:00:00+00') - epoch_us(last_run_at))::HUGEINT) * ((2 * abs((epoch_us(TIMESTAMPTZ '2026-09-15 00:00:00+00') - epoch_us(last_run_at))::HUGEINT) * 10 + 3600000000) // 7200000000) * 0.1)::DECIMAL(18,1) AS hours_since_update,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2026-09-15 00:00:00+00') - epoch_us(last_run_at))::HUGEINT < 12 * 3600000000 THEN 'green'
            WHEN (epoch_us(TIMESTAMPTZ '2026-09-15 00:00:00+00') - epoch_us(last_run_at))::HUGEINT < 25 * 3600000000 THEN 'amber' ELSE 'red' END AS status
FROM current_marks ORDER BY source_name
