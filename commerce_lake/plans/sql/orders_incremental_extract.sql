-- Orders changed since the stored 'orders' mark (default 90 days before 2026-09-15 00:00 UTC),
-- up to that instant, with their customer's email and segment.
WITH mark AS (
    SELECT coalesce(
        (SELECT last_watermark FROM mark_updates WHERE source_name = 'orders'
         ORDER BY updated_at IS NOT NULL DESC, updated_at DESC, last_watermark DESC LIMIT 1),
        TIMESTAMPTZ '2026-09-15 00:00:00+00' - INTERVAL 90 DAY) AS m
)
SELECT o.order_id, o.customer_id, o.status, o.currency, o.subtotal, o.discount_amount, o.tax_amount,
       o.shipping_amount, o.total_amount, o.created_at, o.updated_at,
       c.email AS customer_email, c.segment AS customer_segment
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.updated_at > (SELECT m FROM mark) AND o.updated_at <= TIMESTAMPTZ '2026-09-15 00:00:00+00'
