-- Every violation of the orders contract: one row per (row, failed check).
WITH dup AS (
    SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
),
t AS (
    SELECT o.*, d.order_id IS NOT NULL AS is_dup
    FROM shop_orders o LEFT JOIN dup d ON o.order_id = d.order_id
)
SELECT 'order_id' AS column_name, 'not_null' AS check_name, NULL::VARCHAR AS failure_case, order_id FROM t WHERE order_id IS NULL
UNION ALL SELECT 'order_id', 'unique', order_id, order_id FROM t WHERE is_dup
UNION ALL SELECT 'customer_id', 'not_null', NULL, order_id FROM t WHERE customer_id IS NULL
UNION ALL SELECT 'status', 'not_null', NULL, order_id FROM t WHERE status IS NULL
UNION ALL SELECT 'status', 'accepted_values', status, order_id FROM t
    WHERE status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
UNION ALL SELECT 'total_amount', 'not_null', NULL, order_id FROM t WHERE total_amount IS NULL
UNION ALL SELECT 'total_amount', 'min_value', total_amount::VARCHAR, order_id FROM t WHERE total_amount < 0
UNION ALL SELECT 'created_at', 'not_null', NULL, order_id FROM t WHERE created_at IS NULL
