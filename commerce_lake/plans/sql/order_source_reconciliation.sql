-- Orders deleted at the source, missing from silver, or different there.
WITH deleted AS (
    SELECT DISTINCT coalesce(record_value::JSON -> 'after' ->> 'order_id', record_value::JSON -> 'before' ->> 'order_id') AS order_id
    FROM change_records
    WHERE topic = 'shopdb.source_data.orders' AND record_value IS NOT NULL AND json_valid(record_value)
    EXCEPT SELECT order_id FROM order_change_apply
),
compared AS (
    SELECT s.order_id, 'deleted' AS finding, s.status AS silver_status, NULL AS current_status,
           s.total_amount AS silver_total, NULL::DECIMAL(12,2) AS current_total
    FROM clean_orders s SEMI JOIN deleted d ON s.order_id = d.order_id
    UNION ALL
    SELECT c.order_id, CASE WHEN s.order_id IS NULL THEN 'missing' ELSE 'differs' END,
           s.status, c.status, s.total_amount, c.total_amount
    FROM order_change_apply c LEFT JOIN clean_orders s ON s.order_id = c.order_id
    WHERE CASE WHEN s.order_id IS NULL THEN c.total_amount > 0
               ELSE s.status IS DISTINCT FROM c.status OR s.total_amount IS DISTINCT FROM c.total_amount END
)
SELECT * FROM compared WHERE order_id IS NOT NULL
