-- The 50 newest data-quality results of the 24 hours up to 2026-09-15 00:00 UTC.
SELECT * FROM check_results
WHERE checked_at > TIMESTAMPTZ '2026-09-14 00:00:00+00' AND checked_at <= TIMESTAMPTZ '2026-09-15 00:00:00+00'
ORDER BY checked_at DESC, result_id ASC NULLS LAST
LIMIT 50
