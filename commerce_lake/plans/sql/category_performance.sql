-- Per order date and category: lines, units, revenue and share of the day.
WITH silver_orders_ranked AS (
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
),
silver_products_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY created_at DESC NULLS FIRST, updated_at DESC NULLS LAST,
                 title DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
                 description DESC NULLS LAST, image_url DESC NULLS LAST, rating DESC NULLS LAST,
                 rating_count DESC NULLS LAST) AS rn
    FROM shop_products
),
silver_products AS (
SELECT product_id, title, category, price, description, image_url,
       coalesce(rating, 0)::DECIMAL(3,2) AS rating,
       coalesce(rating_count, 0)::INTEGER AS rating_count,
       created_at
FROM silver_products_ranked
WHERE rn = 1 AND price > 0
),
sold_lines AS (
    SELECT i.*, o.order_date
    FROM silver_items i JOIN silver_orders o ON i.order_id = o.order_id
    WHERE NOT o.is_cancelled
),
per_cat AS (
    SELECT l.order_date AS date, p.category, count(*) AS order_count,
           sum(l.quantity) AS units_sold, sum(l.line_total)::DECIMAL(18,2) AS revenue
    FROM sold_lines l JOIN silver_products p ON l.product_id = p.product_id
    WHERE p.category IS NOT NULL
    GROUP BY l.order_date, p.category
),
with_total AS (SELECT *, sum(revenue) OVER (PARTITION BY date) AS day_total FROM per_cat),
category_performance AS (
    SELECT date, category, order_count::BIGINT AS order_count, units_sold::BIGINT AS units_sold, revenue,
           CASE WHEN (day_total) = 0 THEN NULL ELSE (sign(((revenue) * 100000000)::HUGEINT) * sign(((day_total) * 10000)::HUGEINT) * ((2 * abs(((revenue) * 100000000)::HUGEINT) + abs(((day_total) * 10000)::HUGEINT)) // (2 * abs(((day_total) * 10000)::HUGEINT))) * 0.01)::DECIMAL(18,2) END AS revenue_share_pct
    FROM with_total
)
SELECT * FROM category_performance
