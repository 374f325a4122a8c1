-- Pairs of products that share orders, and how much more often than by chance.
WITH baskets AS (
    SELECT DISTINCT i.order_id, i.product_id
    FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
    WHERE NOT o.is_cancelled AND i.product_id IS NOT NULL
),
counts AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS orders_together,
       x.n::BIGINT AS orders_a, y.n::BIGINT AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (x.n::DOUBLE * y.n) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts x ON x.product_id = a.product_id JOIN counts y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id, x.n, y.n
