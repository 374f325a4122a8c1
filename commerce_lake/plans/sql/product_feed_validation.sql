-- Feed records with converted values and the checks of the products contract that they fail.
WITH pages AS (
    SELECT fetch_id, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS doc FROM catalog_feed
),
records AS (
    SELECT fetch_id, false AS defaults, unnest(from_json(doc, '["JSON"]')) AS r FROM pages WHERE json_type(doc) = 'ARRAY'
    UNION ALL
    SELECT fetch_id, true, unnest(from_json(doc -> 'products', '["JSON"]'))
    FROM pages WHERE json_type(doc) = 'OBJECT' AND json_type(doc -> 'products') = 'ARRAY'
),
fields AS (
    SELECT fetch_id, r ->> 'id' AS product_id,
           CASE WHEN defaults AND json_type(r, '$.title') IS NULL THEN '' ELSE r ->> 'title' END AS title,
           CASE WHEN defaults AND json_type(r, '$.category') IS NULL THEN 'general' ELSE r ->> 'category' END AS category,
           CASE WHEN json_type(r, '$.price') IS NULL THEN CASE WHEN defaults THEN 0.0::DOUBLE END
                WHEN json_type(r, '$.price') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN (r ->> 'price')::DOUBLE
                WHEN json_type(r, '$.price') = 'VARCHAR' AND regexp_full_match(r ->> 'price', '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                THEN trim(r ->> 'price', E' \t\n\r\f\v')::DOUBLE END AS price,
           coalesce(json_type(r, '$.price'), 'NULL') = 'NULL' AS no_price
    FROM records
),
counted AS (SELECT *, count(*) OVER (PARTITION BY fetch_id, product_id) AS copies FROM fields)
SELECT fetch_id, product_id, title, category, price,
       list_filter([
           CASE WHEN price <= 0 THEN 'price_min_exclusive' END,
           CASE WHEN price IS NULL AND no_price THEN 'price_not_null' END,
           CASE WHEN price IS NULL AND NOT no_price THEN 'price_type' END,
           CASE WHEN product_id IS NULL THEN 'product_id_not_null' END,
           CASE WHEN product_id IS NOT NULL AND copies > 1 THEN 'product_id_unique' END,
           CASE WHEN title IS NULL THEN 'title_not_null' END
       ], lambda x: x IS NOT NULL) AS failed_checks
FROM counted
