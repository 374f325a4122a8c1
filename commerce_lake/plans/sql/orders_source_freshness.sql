-- Age of the newest order update at 2026-09-15 00:00 UTC, with warn and error levels.
WITH newest AS (SELECT max(updated_at) AS max_loaded_at FROM shop_orders),
aged AS (
    SELECT max_loaded_at,
           (epoch_us(TIMESTAMPTZ '2026-09-15 00:00:00+00') - epoch_us(max_loaded_at))::DOUBLE / 3600000000.0::DOUBLE AS age_hours
    FROM newest
)
SELECT 'orders' AS source_name, max_loaded_at, age_hours::DOUBLE AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 25 THEN 'error' WHEN age_hours > 12 THEN 'warn' ELSE 'pass' END AS status
FROM aged
