-- Rows loaded before 2026-06-01 00:00 UTC plus the newest version of each order first seen later.
WITH target AS (
    SELECT * FROM shop_orders WHERE _ingested_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
),
incoming AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS FIRST, _ingested_at DESC NULLS LAST,
                 customer_id DESC NULLS LAST, status DESC NULLS LAST, currency DESC NULLS LAST,
                 subtotal DESC NULLS LAST, discount_amount DESC NULLS LAST, tax_amount DESC NULLS LAST,
                 shipping_amount DESC NULLS LAST, total_amount DESC NULLS LAST,
                 created_at DESC NULLS LAST) AS rn
    FROM shop_orders WHERE _ingested_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
)
SELECT * FROM target
UNION ALL
SELECT order_id, customer_id, status, currency, subtotal, discount_amount, tax_amount, shipping_amount,
       total_amount, created_at, updated_at, _ingested_at
FROM incoming i
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM target t WHERE t.order_id = i.order_id)
