-- A row per customer with orders, revenue and first and last order date.
SELECT c.customer_id, c.email, c.segment, c.country,
       count(o.order_id) FILTER (NOT o.is_cancelled)::BIGINT AS order_count,
       count(o.order_id) FILTER (o.is_cancelled)::BIGINT AS cancelled_orders,
       coalesce(sum(o.total_amount) FILTER (NOT o.is_cancelled), 0)::DECIMAL(18,2) AS total_revenue,
       -- totals are positive, so half a cent up before cutting is half away from zero
       CASE WHEN count(o.order_id) FILTER (NOT o.is_cancelled) > 0 THEN
           (((2 * sum((o.total_amount * 100)::HUGEINT) FILTER (NOT o.is_cancelled) + count(o.order_id) FILTER (NOT o.is_cancelled))
             // (2 * count(o.order_id) FILTER (NOT o.is_cancelled))) * 0.01)::DECIMAL(18,2) END AS avg_order_value,
       min(o.order_date) FILTER (NOT o.is_cancelled) AS first_order_date,
       max(o.order_date) FILTER (NOT o.is_cancelled) AS last_order_date
FROM shop_customers c LEFT JOIN clean_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.email, c.segment, c.country
