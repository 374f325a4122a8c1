-- Silver order totals recomputed from silver lines at 8% tax.
WITH orders_ranked AS (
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
FROM orders_ranked
WHERE rn = 1 AND total_amount > 0
),
items_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY item_id
        ORDER BY created_at DESC NULLS FIRST, _ingested_at DESC NULLS LAST,
                 order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
                 unit_price DESC NULLS LAST, line_total DESC NULLS LAST) AS rn
    FROM shop_order_items
),
silver_items AS (
SELECT item_id, order_id, product_id, quantity, unit_price, line_total, created_at
FROM items_ranked
WHERE rn = 1 AND quantity > 0 AND unit_price > 0
),
sums AS (SELECT order_id, sum(line_total) AS lines FROM silver_items GROUP BY order_id),
base AS (
    SELECT o.order_id, coalesce(s.lines, 0)::DECIMAL(12,2) AS subtotal, o.discount_amount, o.shipping_amount,
           o.total_amount AS stored_total
    FROM silver_orders o LEFT JOIN sums s ON o.order_id = s.order_id
),
taxed AS (
    SELECT *, round((subtotal - discount_amount) * 0.08::DECIMAL(6,4), 2)::DECIMAL(12,2) AS tax_amount FROM base
)
SELECT order_id, subtotal, discount_amount, tax_amount, shipping_amount,
       (subtotal - discount_amount + tax_amount + shipping_amount)::DECIMAL(12,2) AS total_amount,
       stored_total,
       (subtotal - discount_amount + tax_amount + shipping_amount)::DECIMAL(12,2) = stored_total AS total_matches
FROM taxed
