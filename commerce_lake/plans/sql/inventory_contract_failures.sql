-- Every null identifier, quantity or reorder point in the inventory count files.
SELECT file_date, sku_id, 'sku_id' AS column_name, 'not_null' AS check_name FROM stock_counts WHERE sku_id IS NULL
UNION ALL SELECT file_date, sku_id, 'product_id', 'not_null' FROM stock_counts WHERE product_id IS NULL
UNION ALL SELECT file_date, sku_id, 'warehouse_id', 'not_null' FROM stock_counts WHERE warehouse_id IS NULL
UNION ALL SELECT file_date, sku_id, 'quantity_on_hand', 'not_null' FROM stock_counts WHERE quantity_on_hand IS NULL
UNION ALL SELECT file_date, sku_id, 'reorder_point', 'not_null' FROM stock_counts WHERE reorder_point IS NULL
