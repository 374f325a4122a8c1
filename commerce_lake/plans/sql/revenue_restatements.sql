-- Figures per order date as known on each day, where they differ from those of the day before.
-- Every day's figures are computed from all rows known by then.
WITH days AS (SELECT DISTINCT CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS known_on FROM shop_orders),
newest AS (
    SELECT d.known_on, o.*
    FROM days d JOIN shop_orders o ON CAST(o._ingested_at AT TIME ZONE 'UTC' AS DATE) <= d.known_on
    QUALIFY row_number() OVER (
        PARTITION BY d.known_on, order_id
        ORDER BY updated_at DESC NULLS FIRST, _ingested_at DESC NULLS LAST,
                 customer_id DESC NULLS LAST, status DESC NULLS LAST, currency DESC NULLS LAST,
                 subtotal DESC NULLS LAST, discount_amount DESC NULLS LAST, tax_amount DESC NULLS LAST,
                 shipping_amount DESC NULLS LAST, total_amount DESC NULLS LAST, created_at DESC NULLS LAST) = 1
),
known AS (
    SELECT known_on, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date, count(*) AS n, sum(total_amount) AS revenue
    FROM newest WHERE total_amount > 0 GROUP BY ALL
),
filled AS (
    SELECT d.known_on, x.order_date, coalesce(k.n, 0) AS n, coalesce(k.revenue, 0) AS revenue
    FROM days d CROSS JOIN (SELECT DISTINCT order_date FROM known) x
    LEFT JOIN known k ON k.known_on = d.known_on AND k.order_date IS NOT DISTINCT FROM x.order_date
),
compared AS (
    SELECT *, coalesce(lag(n) OVER w, 0) AS n_before, coalesce(lag(revenue) OVER w, 0) AS revenue_before
    FROM filled WINDOW w AS (PARTITION BY order_date ORDER BY known_on)
)
SELECT order_date, known_on, n::BIGINT AS order_count, revenue::DECIMAL(18,2) AS total_revenue,
       (revenue - revenue_before)::DECIMAL(18,2) AS revenue_change
FROM compared WHERE n <> n_before OR revenue <> revenue_before
