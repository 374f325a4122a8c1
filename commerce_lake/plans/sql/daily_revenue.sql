-- Daily revenue mart over silver orders (cancelled orders included).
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
)
SELECT * FROM daily_revenue
