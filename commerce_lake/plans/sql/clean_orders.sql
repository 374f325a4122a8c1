-- Silver orders: newest version per order_id (null updated_at counts as newest, then the
-- later _ingested_at, then the remaining columns descending), kept only when total > 0.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS FIRST, _ingested_at DESC NULLS LAST,
                 customer_id DESC NULLS LAST, status DESC NULLS LAST, currency DESC NULLS LAST,
                 subtotal DESC NULLS LAST, discount_amount DESC NULLS LAST, tax_amount DESC NULLS LAST,
                 shipping_amount DESC NULLS LAST, total_amount DESC NULLS LAST,
                 created_at DESC NULLS LAST) AS rn
    FROM shop_orders
)
SELECT order_id, customer_id, status, currency,
       coalesce(subtotal, 0)::DECIMAL(12,2) AS subtotal,
       coalesce(discount_amount, 0)::DECIMAL(12,2) AS discount_amount,
       coalesce(tax_amount, 0)::DECIMAL(12,2) AS tax_amount,
       coalesce(shipping_amount, 0)::DECIMAL(12,2) AS shipping_amount,
       total_amount, created_at, updated_at,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date,
       coalesce(status = 'delivered', false) AS is_completed,
       coalesce(status = 'cancelled', false) AS is_cancelled
FROM ranked
WHERE rn = 1 AND total_amount > 0
