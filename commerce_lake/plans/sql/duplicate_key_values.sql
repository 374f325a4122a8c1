-- Identifying-column values held by more than one row, per raw table, compared as text.
WITH keys AS (
    SELECT 'shop_customers' AS table_name, customer_id::VARCHAR AS key_value FROM shop_customers
    UNION ALL SELECT 'shop_products', product_id::VARCHAR FROM shop_products
    UNION ALL SELECT 'catalog_feed', fetch_id::VARCHAR FROM catalog_feed
    UNION ALL SELECT 'shop_orders', order_id::VARCHAR FROM shop_orders
    UNION ALL SELECT 'shop_order_items', item_id::VARCHAR FROM shop_order_items
    UNION ALL SELECT 'stock_counts', sku_id::VARCHAR FROM stock_counts
    UNION ALL SELECT 'click_records', record_offset::VARCHAR FROM click_records
    UNION ALL SELECT 'change_records', record_offset::VARCHAR FROM change_records
    UNION ALL SELECT 'run_events', run_id::VARCHAR FROM run_events
    UNION ALL SELECT 'check_results', result_id::VARCHAR FROM check_results
)
SELECT table_name, key_value, count(*)::BIGINT AS n_rows
FROM keys WHERE key_value IS NOT NULL
GROUP BY table_name, key_value HAVING count(*) > 1
