-- The 2026-09-14 inventory count file exactly as delivered.
SELECT sku_id, product_name, product_id, warehouse_id, quantity_on_hand, reorder_point, last_count_date, supplier_code
FROM stock_counts WHERE file_date = DATE '2026-09-14'
