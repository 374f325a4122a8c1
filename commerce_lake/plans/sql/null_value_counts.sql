-- Null values per column of every raw table, with the table's row count.
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE "customer_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE "email" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE "first_name" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE "last_name" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE "city" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE "country" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'segment' AS column_name, count(*) FILTER (WHERE "segment" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE "created_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_customers
UNION ALL SELECT 'shop_customers' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE "updated_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_customers
UNION ALL SELECT 'shop_products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE "product_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'title' AS column_name, count(*) FILTER (WHERE "title" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE "category" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE "price" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'description' AS column_name, count(*) FILTER (WHERE "description" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'image_url' AS column_name, count(*) FILTER (WHERE "image_url" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'rating' AS column_name, count(*) FILTER (WHERE "rating" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'rating_count' AS column_name, count(*) FILTER (WHERE "rating_count" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE "created_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE "updated_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_products
UNION ALL SELECT 'catalog_feed' AS table_name, 'fetch_id' AS column_name, count(*) FILTER (WHERE "fetch_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM catalog_feed
UNION ALL SELECT 'catalog_feed' AS table_name, 'fetched_at' AS column_name, count(*) FILTER (WHERE "fetched_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM catalog_feed
UNION ALL SELECT 'catalog_feed' AS table_name, 'endpoint' AS column_name, count(*) FILTER (WHERE "endpoint" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM catalog_feed
UNION ALL SELECT 'catalog_feed' AS table_name, 'http_status' AS column_name, count(*) FILTER (WHERE "http_status" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM catalog_feed
UNION ALL SELECT 'catalog_feed' AS table_name, 'body' AS column_name, count(*) FILTER (WHERE "body" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM catalog_feed
UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE "order_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE "customer_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'currency' AS column_name, count(*) FILTER (WHERE "currency" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'subtotal' AS column_name, count(*) FILTER (WHERE "subtotal" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'discount_amount' AS column_name, count(*) FILTER (WHERE "discount_amount" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'tax_amount' AS column_name, count(*) FILTER (WHERE "tax_amount" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'shipping_amount' AS column_name, count(*) FILTER (WHERE "shipping_amount" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'total_amount' AS column_name, count(*) FILTER (WHERE "total_amount" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE "created_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE "updated_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, '_ingested_at' AS column_name, count(*) FILTER (WHERE "_ingested_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_orders
UNION ALL SELECT 'shop_order_items' AS table_name, 'item_id' AS column_name, count(*) FILTER (WHERE "item_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE "order_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE "product_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE "quantity" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE "unit_price" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, 'line_total' AS column_name, count(*) FILTER (WHERE "line_total" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE "created_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_order_items
UNION ALL SELECT 'shop_order_items' AS table_name, '_ingested_at' AS column_name, count(*) FILTER (WHERE "_ingested_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM shop_order_items
UNION ALL SELECT 'stock_counts' AS table_name, 'file_date' AS column_name, count(*) FILTER (WHERE "file_date" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM stock_counts
UNION ALL SELECT 'stock_counts' AS table_name, 'sku_id' AS column_name, count(*) FILTER (WHERE "sku_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM stock_counts
UNION ALL SELECT 'stock_counts' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE "product_name" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM stock_counts
UNION ALL SELECT 'stock_counts' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE "product_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM stock_counts
UNION ALL SELECT 'stock_counts' AS table_name, 'warehouse_id' AS column_name, count(*) FILTER (WHERE "warehouse_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM stock_counts
UNION ALL SELECT 'stock_counts' AS table_name, 'quantity_on_hand' AS column_name, count(*) FILTER (WHERE "quantity_on_hand" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM stock_counts
UNION ALL SELECT 'stock_counts' AS table_name, 'reorder_point' AS column_name, count(*) FILTER (WHERE "reorder_point" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM stock_counts
UNION ALL SELECT 'stock_counts' AS table_name, 'last_count_date' AS column_name, count(*) FILTER (WHERE "last_count_date" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM stock_counts
UNION ALL SELECT 'stock_counts' AS table_name, 'supplier_code' AS column_name, count(*) FILTER (WHERE "supplier_code" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM stock_counts
UNION ALL SELECT 'click_records' AS table_name, 'record_offset' AS column_name, count(*) FILTER (WHERE "record_offset" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM click_records
UNION ALL SELECT 'click_records' AS table_name, 'record_partition' AS column_name, count(*) FILTER (WHERE "record_partition" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM click_records
UNION ALL SELECT 'click_records' AS table_name, 'record_key' AS column_name, count(*) FILTER (WHERE "record_key" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM click_records
UNION ALL SELECT 'click_records' AS table_name, 'record_value' AS column_name, count(*) FILTER (WHERE "record_value" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM click_records
UNION ALL SELECT 'click_records' AS table_name, 'received_at' AS column_name, count(*) FILTER (WHERE "received_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM click_records
UNION ALL SELECT 'change_records' AS table_name, 'record_offset' AS column_name, count(*) FILTER (WHERE "record_offset" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM change_records
UNION ALL SELECT 'change_records' AS table_name, 'topic' AS column_name, count(*) FILTER (WHERE "topic" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM change_records
UNION ALL SELECT 'change_records' AS table_name, 'record_key' AS column_name, count(*) FILTER (WHERE "record_key" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM change_records
UNION ALL SELECT 'change_records' AS table_name, 'record_value' AS column_name, count(*) FILTER (WHERE "record_value" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM change_records
UNION ALL SELECT 'change_records' AS table_name, 'received_at' AS column_name, count(*) FILTER (WHERE "received_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM change_records
UNION ALL SELECT 'run_events' AS table_name, 'run_id' AS column_name, count(*) FILTER (WHERE "run_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'run_events' AS table_name, 'source_name' AS column_name, count(*) FILTER (WHERE "source_name" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'run_events' AS table_name, 'dag_id' AS column_name, count(*) FILTER (WHERE "dag_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'run_events' AS table_name, 'run_date' AS column_name, count(*) FILTER (WHERE "run_date" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'run_events' AS table_name, 'started_at' AS column_name, count(*) FILTER (WHERE "started_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'run_events' AS table_name, 'finished_at' AS column_name, count(*) FILTER (WHERE "finished_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'run_events' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'run_events' AS table_name, 'rows_extracted' AS column_name, count(*) FILTER (WHERE "rows_extracted" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'run_events' AS table_name, 'rows_written' AS column_name, count(*) FILTER (WHERE "rows_written" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'run_events' AS table_name, 'error_message' AS column_name, count(*) FILTER (WHERE "error_message" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'run_events' AS table_name, 'watermark_from' AS column_name, count(*) FILTER (WHERE "watermark_from" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'run_events' AS table_name, 'watermark_to' AS column_name, count(*) FILTER (WHERE "watermark_to" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'run_events' AS table_name, 'logged_at' AS column_name, count(*) FILTER (WHERE "logged_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM run_events
UNION ALL SELECT 'mark_updates' AS table_name, 'source_name' AS column_name, count(*) FILTER (WHERE "source_name" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM mark_updates
UNION ALL SELECT 'mark_updates' AS table_name, 'last_run_at' AS column_name, count(*) FILTER (WHERE "last_run_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM mark_updates
UNION ALL SELECT 'mark_updates' AS table_name, 'last_watermark' AS column_name, count(*) FILTER (WHERE "last_watermark" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM mark_updates
UNION ALL SELECT 'mark_updates' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE "updated_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM mark_updates
UNION ALL SELECT 'check_results' AS table_name, 'result_id' AS column_name, count(*) FILTER (WHERE "result_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM check_results
UNION ALL SELECT 'check_results' AS table_name, 'run_id' AS column_name, count(*) FILTER (WHERE "run_id" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM check_results
UNION ALL SELECT 'check_results' AS table_name, 'check_name' AS column_name, count(*) FILTER (WHERE "check_name" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM check_results
UNION ALL SELECT 'check_results' AS table_name, 'table_name' AS column_name, count(*) FILTER (WHERE "table_name" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM check_results
UNION ALL SELECT 'check_results' AS table_name, 'column_name' AS column_name, count(*) FILTER (WHERE "column_name" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM check_results
UNION ALL SELECT 'check_results' AS table_name, 'result' AS column_name, count(*) FILTER (WHERE "result" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM check_results
UNION ALL SELECT 'check_results' AS table_name, 'failing_rows' AS column_name, count(*) FILTER (WHERE "failing_rows" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM check_results
UNION ALL SELECT 'check_results' AS table_name, 'total_rows' AS column_name, count(*) FILTER (WHERE "total_rows" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM check_results
UNION ALL SELECT 'check_results' AS table_name, 'details' AS column_name, count(*) FILTER (WHERE "details" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM check_results
UNION ALL SELECT 'check_results' AS table_name, 'checked_at' AS column_name, count(*) FILTER (WHERE "checked_at" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS total_rows FROM check_results
