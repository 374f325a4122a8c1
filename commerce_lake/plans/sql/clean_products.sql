-- Silver products: newest load per product_id by created_at (null newest, then later
-- updated_at), kept only with a positive price; missing ratings become 0.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY created_at DESC NULLS FIRST, updated_at DESC NULLS LAST,
                 title DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
                 description DESC NULLS LAST, image_url DESC NULLS LAST, rating DESC NULLS LAST,
                 rating_count DESC NULLS LAST) AS rn
    FROM shop_products
)
SELECT product_id, title, category, price, description, image_url,
       coalesce(rating, 0)::DECIMAL(3,2) AS rating,
       coalesce(rating_count, 0)::INTEGER AS rating_count,
       created_at
FROM ranked
WHERE rn = 1 AND price > 0
