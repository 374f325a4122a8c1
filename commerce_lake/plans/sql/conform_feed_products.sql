-- Feed rows fitted to the product table's shape and length limits.
WITH pages AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS doc
    FROM catalog_feed
),
primary_records AS (
    SELECT fetch_id, endpoint, fetched_at, unnest(from_json(doc, '["JSON"]')) AS r
    FROM pages WHERE json_type(doc) = 'ARRAY'
),
fallback_records AS (
    SELECT fetch_id, endpoint, fetched_at, unnest(from_json(doc -> 'products', '["JSON"]')) AS r
    FROM pages WHERE json_type(doc) = 'OBJECT' AND json_type(doc -> 'products') = 'ARRAY'
),
feed AS (
    SELECT fetch_id, r ->> 'id' AS product_id, r ->> 'title' AS title, r ->> 'category' AS category,
           TRY_CAST(r ->> 'price' AS DOUBLE) AS price, r ->> 'description' AS description,
           r ->> 'image' AS image_url,
           CASE WHEN json_type(r -> 'rating') = 'OBJECT' THEN TRY_CAST(r -> 'rating' ->> 'rate' AS DOUBLE) ELSE 0.0 END AS rating_rate,
           CASE WHEN json_type(r -> 'rating') = 'OBJECT' THEN TRY_CAST(r -> 'rating' ->> 'count' AS INTEGER) ELSE 0 END AS rating_count,
           endpoint, fetched_at
    FROM primary_records
    UNION ALL
    SELECT fetch_id, r ->> 'id', coalesce(r ->> 'title', ''), coalesce(r ->> 'category', 'general'),
           coalesce(TRY_CAST(r ->> 'price' AS DOUBLE), 0.0), coalesce(r ->> 'description', ''),
           coalesce(r ->> 'thumbnail', ''), coalesce(TRY_CAST(r ->> 'rating' AS DOUBLE), 0.0),
           coalesce(TRY_CAST(r ->> 'stock' AS INTEGER), 0), endpoint, fetched_at
    FROM fallback_records
)
SELECT fetch_id, product_id, left(title, 500) AS title, left(category, 100) AS category,
       TRY_CAST(price AS DECIMAL(10,2)) AS price, left(description, 2000) AS description,
       left(image_url, 500) AS image_url,
       coalesce(TRY_CAST(rating_rate AS DECIMAL(3,2)), 0)::DECIMAL(3,2) AS rating,
       coalesce(rating_count, 0)::INTEGER AS rating_count, fetched_at AS created_at
FROM feed
