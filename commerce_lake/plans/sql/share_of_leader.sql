-- Each top-10 product's revenue as a percentage of the leader's.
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
sales AS (
    SELECT product_id, count(DISTINCT order_id) AS order_count, sum(quantity) AS units_sold,
           sum(line_total)::DECIMAL(18,2) AS total_revenue, sum(unit_price) AS price_sum, count(*) AS n_lines
    FROM sold_lines GROUP BY product_id
),
top_products AS (
    SELECT rank() OVER (ORDER BY s.total_revenue DESC)::BIGINT AS rank,
           s.product_id, p.title AS product_name, p.category,
           s.order_count::BIGINT AS order_count, s.units_sold::BIGINT AS units_sold, s.total_revenue,
           CASE WHEN (s.n_lines) = 0 THEN NULL ELSE (sign(((s.price_sum) * 10000)::HUGEINT) * sign(((s.n_lines) * 100)::HUGEINT) * ((2 * abs(((s.price_sum) * 10000)::HUGEINT) + abs(((s.n_lines) * 100)::HUGEINT)) // (2 * abs(((s.n_lines) * 100)::HUGEINT))) * 0.01)::DECIMAL(18,2) END AS avg_selling_price,
           p.price AS list_price,
           rank() OVER (ORDER BY s.units_sold DESC)::BIGINT AS units_rank
    FROM sales s LEFT JOIN silver_products p ON s.product_id = p.product_id
),
top_n AS (
    SELECT rank, product_id, product_name, category, total_revenue, units_sold, order_count, avg_selling_price
    FROM top_products ORDER BY rank ASC, product_id ASC NULLS LAST LIMIT 10
)
SELECT rank, product_id, coalesce(product_name, product_id) AS display_name, total_revenue,
       CASE WHEN max(total_revenue) OVER () = 0 THEN NULL
            ELSE total_revenue::DOUBLE / (max(total_revenue) OVER ())::DOUBLE * 100.0 END AS pct_of_leader
FROM top_n
