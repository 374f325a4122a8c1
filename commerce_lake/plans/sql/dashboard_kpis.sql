-- Headline row: revenue summary for 2026-09-15 plus the stock alert count.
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
silver_inventory_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY sku_id
        ORDER BY last_count_date DESC NULLS LAST, file_date DESC NULLS LAST,
                 quantity_on_hand DESC NULLS LAST, product_name DESC NULLS LAST,
                 product_id DESC NULLS LAST, warehouse_id DESC NULLS LAST,
                 reorder_point DESC NULLS LAST, supplier_code DESC NULLS LAST) AS rn
    FROM stock_counts
),
silver_inventory AS (
SELECT sku_id, product_name, product_id, warehouse_id,
       greatest(coalesce(quantity_on_hand, 0), 0)::INTEGER AS quantity_on_hand,
       coalesce(reorder_point, 0)::INTEGER AS reorder_point,
       last_count_date, supplier_code,
       coalesce(quantity_on_hand < 0, false) AS had_negative_quantity
FROM silver_inventory_ranked
WHERE rn = 1
),
sold_lines AS (
    SELECT i.*, o.order_date
    FROM silver_items i JOIN silver_orders o ON i.order_id = o.order_id
    WHERE NOT o.is_cancelled
),
velocity AS (
    SELECT product_id, sum(quantity)::BIGINT AS units_sold, count(DISTINCT order_date)::BIGINT AS selling_days
    FROM sold_lines
    WHERE order_date BETWEEN DATE '2026-08-16' AND DATE '2026-09-15'
    GROUP BY product_id
),
sales_velocity AS (
    SELECT product_id, units_sold, selling_days, CASE WHEN (selling_days) = 0 THEN NULL ELSE (sign(((units_sold) * 100)::HUGEINT) * sign(((selling_days) * 1)::HUGEINT) * ((2 * abs(((units_sold) * 100)::HUGEINT) + abs(((selling_days) * 1)::HUGEINT)) // (2 * abs(((selling_days) * 1)::HUGEINT))) * 0.01)::DECIMAL(18,2) END AS avg_daily_units_sold FROM velocity
),
health_base AS (
    SELECT v.*, coalesce(s.avg_daily_units_sold, 0)::DECIMAL(18,2) AS rate
    FROM silver_inventory v LEFT JOIN sales_velocity s ON v.product_id = s.product_id
),
inventory_health AS (
    SELECT sku_id, product_name, product_id, warehouse_id, quantity_on_hand, reorder_point,
           supplier_code, last_count_date, rate AS avg_daily_units_sold,
           CASE WHEN (rate) = 0 THEN NULL ELSE (sign(((quantity_on_hand) * 1000)::HUGEINT) * sign(((rate) * 100)::HUGEINT) * ((2 * abs(((quantity_on_hand) * 1000)::HUGEINT) + abs(((rate) * 100)::HUGEINT)) // (2 * abs(((rate) * 100)::HUGEINT))) * 0.1)::DECIMAL(18,1) END AS days_of_stock,
           CASE WHEN quantity_on_hand = 0 THEN 'out_of_stock'
                WHEN quantity_on_hand < reorder_point THEN 'low_stock'
                WHEN quantity_on_hand > 3 * reorder_point THEN 'overstock'
                ELSE 'healthy' END AS status_flag,
           had_negative_quantity
    FROM health_base
),
inventory_alerts AS (
    SELECT sku_id, product_name, product_id, warehouse_id, quantity_on_hand, reorder_point, days_of_stock, status_flag, avg_daily_units_sold FROM inventory_health WHERE status_flag IN ('out_of_stock', 'low_stock')
),
per_day AS (
    SELECT order_date AS date, count(*) AS order_count,
           sum(total_amount)::DECIMAL(18,2) AS total_revenue,
           count(*) FILTER (WHERE is_cancelled) AS cancelled_orders,
           count(*) FILTER (WHERE is_completed) AS completed_orders,
           coalesce(sum(total_amount) FILTER (WHERE is_completed), 0)::DECIMAL(18,2) AS completed_revenue
    FROM silver_orders GROUP BY order_date
),
framed AS (
    SELECT *,
           sum(total_revenue) OVER w7 AS sum7, count(*) OVER w7 AS n7,
           lag(total_revenue) OVER (ORDER BY date ASC NULLS LAST) AS prev
    FROM per_day
    WINDOW w7 AS (ORDER BY date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
daily_revenue AS (
    SELECT date, order_count::BIGINT AS order_count, total_revenue,
           CASE WHEN (order_count) = 0 THEN NULL ELSE (sign(((total_revenue) * 10000)::HUGEINT) * sign(((order_count) * 100)::HUGEINT) * ((2 * abs(((total_revenue) * 10000)::HUGEINT) + abs(((order_count) * 100)::HUGEINT)) // (2 * abs(((order_count) * 100)::HUGEINT))) * 0.01)::DECIMAL(18,2) END AS avg_order_value,
           cancelled_orders::BIGINT AS cancelled_orders, completed_orders::BIGINT AS completed_orders,
           completed_revenue,
           CASE WHEN (n7) = 0 THEN NULL ELSE (sign(((sum7) * 10000)::HUGEINT) * sign(((n7) * 100)::HUGEINT) * ((2 * abs(((sum7) * 10000)::HUGEINT) + abs(((n7) * 100)::HUGEINT)) // (2 * abs(((n7) * 100)::HUGEINT))) * 0.01)::DECIMAL(18,2) END AS revenue_7day_avg,
           prev::DECIMAL(18,2) AS prev_day_revenue,
           CASE WHEN (prev) = 0 THEN NULL ELSE (sign(((total_revenue - prev) * 100000000)::HUGEINT) * sign(((prev) * 10000)::HUGEINT) * ((2 * abs(((total_revenue - prev) * 100000000)::HUGEINT) + abs(((prev) * 10000)::HUGEINT)) // (2 * abs(((prev) * 10000)::HUGEINT))) * 0.01)::DECIMAL(18,2) END AS revenue_growth_pct
    FROM framed
),
summary AS (SELECT 
    sum(total_revenue) FILTER (WHERE date BETWEEN DATE '2026-09-01' AND DATE '2026-09-15') AS mtd,
    sum(order_count) FILTER (WHERE date BETWEEN DATE '2026-09-01' AND DATE '2026-09-15') AS orders,
    sum(avg_order_value) FILTER (WHERE date BETWEEN DATE '2026-09-01' AND DATE '2026-09-15')::DOUBLE
        / count(avg_order_value) FILTER (WHERE date BETWEEN DATE '2026-09-01' AND DATE '2026-09-15') AS aov,
    sum(total_revenue) FILTER (WHERE date >= DATE '2026-08-01' AND date < DATE '2026-09-01') AS prev_sum FROM daily_revenue)
SELECT 
    coalesce(mtd, 0)::DECIMAL(18,2) AS total_revenue_mtd,
    coalesce(orders, 0)::BIGINT AS order_count_mtd,
    coalesce(aov, 0.0)::DOUBLE AS aov,
    CASE WHEN (coalesce(prev_sum, 0)) = 0 THEN NULL ELSE (sign(((coalesce(mtd, 0) - coalesce(prev_sum, 0)) * 100000000)::HUGEINT) * sign(((coalesce(prev_sum, 0)) * 10000)::HUGEINT) * ((2 * abs(((coalesce(mtd, 0) - coalesce(prev_sum, 0)) * 100000000)::HUGEINT) + abs(((coalesce(prev_sum, 0)) * 10000)::HUGEINT)) // (2 * abs(((coalesce(prev_sum, 0)) * 10000)::HUGEINT))) * 0.01)::DECIMAL(18,2) END AS revenue_growth_pct,
    (SELECT count(*) FROM inventory_alerts)::BIGINT AS alert_count
FROM summary
