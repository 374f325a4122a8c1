-- Silver order lines whose non-null order_id matches no silver order.
WITH
silver_orders_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS FIRST, _ingested_at DESC NULLS LAST,
                 customer_id DESC NULLS LAST, status DESC NULLS LAST, currency DESC NULLS LAST,
                 subtotal DESC NULLS LAST, discount_amount DESC NULLS LAST, tax_amount DESC NULLS LAST,
                 shipping_amount DESC NULLS LAST, total_amount DESC NULLS LAST,
                 created_at DESC NULLS LAST) AS rn
    FROM shop_orders
),
silver_orders AS (
SELECT order_id, customer_id, status, currency,
       coalesce(subtotal, 0)::DECIMAL(12,2) AS subtotal,
       coalesce(discount_amount, 0)::DECIMAL(12,2) AS discount_amount,
       coalesce(tax_amount, 0)::DECIMAL(12,2) AS tax_amount,
       coalesce(shipping_amount, 0)::DECIMAL(12,2) AS shipping_amount,
       total_amount, created_at, updated_at,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date,
       coalesce(status = 'delivered', false) AS is_completed,
       coalesce(status = 'cancelled', false) AS is_cancelled
FROM silver_orders_ranked
WHERE rn = 1 AND total_amount > 0
),
silver_items_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY item_id
        ORDER BY created_at DESC NULLS FIRST, _ingested_at DESC NULLS LAST,
                 order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
                 unit_price DESC NULLS LAST, line_total DESC NULLS LAST) AS rn
    FROM shop_order_items
),
silver_items AS (
SELECT item_id, order_id, product_id, quantity, unit_price, line_total, created_at
FROM silver_items_ranked
WHERE rn = 1 AND quantity > 0 AND unit_price > 0
)
SELECT item_id, order_id FROM silver_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id)
