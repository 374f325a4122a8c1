-- Revenue per product against the list prices in force when its orders were made.
WITH lines AS (
    SELECT i.item_id, i.product_id, i.quantity, i.line_total, p.price
    FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
    LEFT JOIN shop_products p ON p.product_id = i.product_id AND p.created_at <= o.created_at AND p.price > 0
    WHERE NOT o.is_cancelled
    QUALIFY row_number() OVER (PARTITION BY i.item_id ORDER BY p.created_at DESC NULLS LAST, p.updated_at DESC NULLS LAST, p.price DESC NULLS LAST) = 1
),
sums AS (
    SELECT product_id, count(*)::BIGINT AS lines, count(*) FILTER (price IS NULL)::BIGINT AS unpriced_lines,
           coalesce(sum(line_total) FILTER (price IS NOT NULL), 0)::DECIMAL(18,2) AS revenue,
           coalesce(sum(quantity * price), 0)::DECIMAL(18,2) AS list_revenue
    FROM lines GROUP BY product_id
),
cents AS (SELECT *, ((list_revenue - revenue) * 100)::HUGEINT * 10000 AS off, (list_revenue * 100)::HUGEINT AS total FROM sums)
SELECT product_id, lines, unpriced_lines, revenue, list_revenue,
       CASE WHEN total > 0 THEN (sign(off) * ((2 * abs(off) + total) // (2 * total)) * 0.01)::DECIMAL(18,2) END AS discount_pct
FROM cents
