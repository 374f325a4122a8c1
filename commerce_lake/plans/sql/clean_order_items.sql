-- Silver order lines: newest copy per item_id (null created_at counts as newest, then the
-- later _ingested_at), kept only with positive quantity and unit price.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY item_id
        ORDER BY created_at DESC NULLS FIRST, _ingested_at DESC NULLS LAST,
                 order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
                 unit_price DESC NULLS LAST, line_total DESC NULLS LAST) AS rn
    FROM shop_order_items
)
SELECT item_id, order_id, product_id, quantity, unit_price, line_total, created_at
FROM ranked
WHERE rn = 1 AND quantity > 0 AND unit_price > 0
