-- Order rows that arrived when the 'orders' mark had already passed their update time.
WITH marks AS (
    SELECT updated_at, max(last_watermark) AS mark
    FROM mark_updates WHERE source_name = 'orders' AND updated_at IS NOT NULL
    GROUP BY updated_at
),
arrivals AS (
    SELECT o.order_id, o.updated_at, o._ingested_at, m.mark AS mark_at_arrival
    FROM (SELECT * FROM shop_orders WHERE updated_at IS NOT NULL) o
    ASOF JOIN marks m ON o._ingested_at >= m.updated_at
)
SELECT order_id, updated_at, _ingested_at, mark_at_arrival
FROM arrivals WHERE updated_at <= mark_at_arrival
