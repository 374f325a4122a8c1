-- The periods that each order spent in a status.
WITH versions AS (
    SELECT order_id, updated_at, status
    FROM shop_orders
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY _ingested_at DESC, status DESC NULLS LAST) = 1
),
marked AS (
    SELECT *, lag(updated_at) OVER w IS NULL OR lag(status) OVER w IS DISTINCT FROM status AS begins
    FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
)
SELECT order_id, status, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current
FROM marked WHERE begins WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
