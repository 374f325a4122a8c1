-- Rows breaking the source tables' declared keys, uniqueness, references, not-null,
-- positivity and length limits.
WITH rep AS (
    SELECT 'shop_customers' AS t, 'customer_id_unique' AS c, customer_id AS v FROM shop_customers
    UNION ALL SELECT 'shop_customers', 'email_unique', email FROM shop_customers
    UNION ALL SELECT 'shop_orders', 'order_id_unique', order_id FROM shop_orders
    UNION ALL SELECT 'shop_order_items', 'item_id_unique', item_id FROM shop_order_items
    UNION ALL SELECT 'shop_products', 'product_id_unique', product_id FROM shop_products
),
rep_counts AS (
    SELECT t, c, count(*) AS n FROM rep WHERE v IS NOT NULL GROUP BY t, c, v
),
uniques AS (
    SELECT t, c, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS failing FROM rep_counts GROUP BY t, c
),
all_uniques AS (
    SELECT x.t, x.c, coalesce(u.failing, 0) AS failing
    FROM (VALUES ('shop_customers', 'customer_id_unique'), ('shop_customers', 'email_unique'),
                 ('shop_orders', 'order_id_unique'), ('shop_order_items', 'item_id_unique'),
                 ('shop_products', 'product_id_unique')) x(t, c)
    LEFT JOIN uniques u ON u.t = x.t AND u.c = x.c
)
SELECT t AS table_name, c AS constraint_name, failing::BIGINT AS failing_rows FROM all_uniques
UNION ALL SELECT 'shop_customers', 'email_not_null', count(*) FILTER (WHERE email IS NULL) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'first_name_not_null', count(*) FILTER (WHERE first_name IS NULL) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'last_name_not_null', count(*) FILTER (WHERE last_name IS NULL) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'email_length_255', count(*) FILTER (WHERE length(email) > 255) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'first_name_length_100', count(*) FILTER (WHERE length(first_name) > 100) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'last_name_length_100', count(*) FILTER (WHERE length(last_name) > 100) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'city_length_100', count(*) FILTER (WHERE length(city) > 100) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'country_length_100', count(*) FILTER (WHERE length(country) > 100) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'segment_length_50', count(*) FILTER (WHERE length(segment) > 50) FROM shop_customers
UNION ALL SELECT 'shop_orders', 'status_not_null', count(*) FILTER (WHERE status IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'customer_id_reference', count(*) FROM shop_orders o
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'shop_order_items', 'quantity_not_null', count(*) FILTER (WHERE quantity IS NULL) FROM shop_order_items
UNION ALL SELECT 'shop_order_items', 'unit_price_not_null', count(*) FILTER (WHERE unit_price IS NULL) FROM shop_order_items
UNION ALL SELECT 'shop_order_items', 'quantity_positive', count(*) FILTER (WHERE quantity <= 0) FROM shop_order_items
UNION ALL SELECT 'shop_order_items', 'order_id_reference', count(*) FROM shop_order_items i
    WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'shop_products', 'title_not_null', count(*) FILTER (WHERE title IS NULL) FROM shop_products
UNION ALL SELECT 'shop_products', 'title_length_500', count(*) FILTER (WHERE length(title) > 500) FROM shop_products
UNION ALL SELECT 'shop_products', 'category_length_100', count(*) FILTER (WHERE length(category) > 100) FROM shop_products
