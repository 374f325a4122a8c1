-- Current order lines from the order-items change feed.
WITH changes AS (
    SELECT record_value::JSON AS v
    FROM change_records
    WHERE topic = 'shopdb.source_data.order_items' AND record_value IS NOT NULL AND json_valid(record_value)
),
decoded AS (
    SELECT coalesce(v -> 'after' ->> 'item_id', v -> 'before' ->> 'item_id') AS change_key,
           TRY_CAST(v -> 'source' ->> 'lsn' AS BIGINT) AS last_lsn,
           v ->> 'op' AS op,
           v -> 'after' ->> 'item_id' AS item_id,
           v -> 'after' ->> 'order_id' AS order_id,
           v -> 'after' ->> 'product_id' AS product_id,
           TRY_CAST(v -> 'after' ->> 'quantity' AS INTEGER) AS quantity,
           TRY_CAST(v -> 'after' ->> 'unit_price' AS DECIMAL(10,2)) AS unit_price,
           TRY_CAST(v -> 'after' ->> 'line_total' AS DECIMAL(12,2)) AS line_total,
           TRY_CAST(v -> 'after' ->> 'created_at' AS TIMESTAMPTZ) AS created_at
    FROM changes
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY change_key ORDER BY last_lsn DESC NULLS LAST, op DESC NULLS LAST, item_id DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, line_total DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM decoded
)
SELECT item_id, order_id, product_id, quantity, unit_price, line_total, created_at, last_lsn
FROM ranked
WHERE rn = 1 AND change_key IS NOT NULL AND coalesce(op <> 'd', true)
