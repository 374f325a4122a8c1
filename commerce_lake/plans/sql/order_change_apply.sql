-- Current orders from the orders change feed.
WITH changes AS (
    SELECT record_value::JSON AS v
    FROM change_records
    WHERE topic = 'shopdb.source_data.orders' AND record_value IS NOT NULL AND json_valid(record_value)
),
decoded AS (
    SELECT coalesce(v -> 'after' ->> 'order_id', v -> 'before' ->> 'order_id') AS change_key,
           TRY_CAST(v -> 'source' ->> 'lsn' AS BIGINT) AS last_lsn,
           v ->> 'op' AS op,
           v -> 'after' ->> 'order_id' AS order_id,
           v -> 'after' ->> 'customer_id' AS customer_id,
           v -> 'after' ->> 'status' AS status,
           v -> 'after' ->> 'currency' AS currency,
           TRY_CAST(v -> 'after' ->> 'subtotal' AS DECIMAL(12,2)) AS subtotal,
           TRY_CAST(v -> 'after' ->> 'discount_amount' AS DECIMAL(12,2)) AS discount_amount,
           TRY_CAST(v -> 'after' ->> 'tax_amount' AS DECIMAL(12,2)) AS tax_amount,
           TRY_CAST(v -> 'after' ->> 'shipping_amount' AS DECIMAL(12,2)) AS shipping_amount,
           TRY_CAST(v -> 'after' ->> 'total_amount' AS DECIMAL(12,2)) AS total_amount,
           TRY_CAST(v -> 'after' ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
           TRY_CAST(v -> 'after' ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at
    FROM changes
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY change_key ORDER BY last_lsn DESC NULLS LAST, op DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, status DESC NULLS LAST, currency DESC NULLS LAST, subtotal DESC NULLS LAST, discount_amount DESC NULLS LAST, tax_amount DESC NULLS LAST, shipping_amount DESC NULLS LAST, total_amount DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn
    FROM decoded
)
SELECT order_id, customer_id, status, currency, subtotal, discount_amount, tax_amount, shipping_amount, total_amount, created_at, updated_at, last_lsn
FROM ranked
WHERE rn = 1 AND change_key IS NOT NULL AND coalesce(op <> 'd', true)
