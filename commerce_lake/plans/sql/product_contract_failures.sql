-- Every violation of the products contract over loaded product rows.
WITH dup AS (
    SELECT product_id FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
),
t AS (
    SELECT p.*, d.product_id IS NOT NULL AS is_dup
    FROM shop_products p LEFT JOIN dup d ON p.product_id = d.product_id
)
SELECT 'product_id' AS column_name, 'not_null' AS check_name, NULL::VARCHAR AS failure_case, product_id FROM t WHERE product_id IS NULL
UNION ALL SELECT 'product_id', 'unique', product_id, product_id FROM t WHERE is_dup
UNION ALL SELECT 'title', 'not_null', NULL, product_id FROM t WHERE title IS NULL
UNION ALL SELECT 'price', 'not_null', NULL, product_id FROM t WHERE price IS NULL
UNION ALL SELECT 'price', 'min_exclusive', price::VARCHAR, product_id FROM t WHERE price <= 0
