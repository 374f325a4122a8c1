-- Non-null order statuses outside the accepted set, with their row counts.
SELECT status, count(*)::BIGINT AS n_rows
FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
GROUP BY status
