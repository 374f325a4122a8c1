-- Hours since each source's newest loaded data at 2026-09-15 00:00 UTC, stalest first.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_name
        ORDER BY updated_at DESC NULLS LAST, last_run_at DESC NULLS LAST, last_watermark DESC NULLS LAST) AS rn
    FROM mark_updates
),
current_marks AS (SELECT * FROM ranked WHERE rn = 1)
SELECT source_name, last_watermark, (sign((epoch_us(TIMESTAMPTZ '2026-09-15 00:00:00+00') - epoch_us(last_watermark))::HUGEINT) * ((2 * abs((epoch_us(TIMESTAMPTZ '2026-09-15 00:00:00+00') - epoch_us(last_watermark))::HUGEINT) * 10 + 3600000000) // 7200000000) * 0.1)::DECIMAL(18,1) AS hours_stale
FROM current_marks ORDER BY hours_stale DESC NULLS LAST, source_name
