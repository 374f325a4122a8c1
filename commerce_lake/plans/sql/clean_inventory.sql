-- Silver inventory: latest count per sku_id (nulls one group) by last_count_date, then
-- file_date, then quantity, then the remaining columns; quantities repaired and flagged.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY sku_id
        ORDER BY last_count_date DESC NULLS LAST, file_date DESC NULLS LAST,
                 quantity_on_hand DESC NULLS LAST, product_name DESC NULLS LAST,
                 product_id DESC NULLS LAST, warehouse_id DESC NULLS LAST,
                 reorder_point DESC NULLS LAST, supplier_code DESC NULLS LAST) AS rn
    FROM stock_counts
)
SELECT sku_id, product_name, product_id, warehouse_id,
       greatest(coalesce(quantity_on_hand, 0), 0)::INTEGER AS quantity_on_hand,
       coalesce(reorder_point, 0)::INTEGER AS reorder_point,
       last_count_date, supplier_code,
       coalesce(quantity_on_hand < 0, false) AS had_negative_quantity
FROM ranked
WHERE rn = 1
