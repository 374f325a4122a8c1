-- Per product, sessions that viewed it or put it in a cart, against its sales.
WITH events AS (
    SELECT record_value ->> '$.session_id' AS session_id, record_value ->> '$.event_type' AS event_type,
           record_value ->> '$.product_id' AS product_id
    FROM (
        SELECT CASE WHEN json_valid(r.record_value) THEN r.record_value END AS record_value
        FROM click_records r ANTI JOIN clickstream_rejects x ON r.record_offset = x.record_offset
        WHERE NOT regexp_full_match(r.record_value, '\s*')
    )
    WHERE record_value ->> '$.session_id' IS NOT NULL
),
clicks AS (
    SELECT product_id,
           count(DISTINCT session_id) FILTER (event_type = 'product_view') AS views,
           count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS carts,
           count(DISTINCT session_id) FILTER (event_type = 'add_to_cart' AND session_id NOT IN (
               SELECT session_id FROM events WHERE event_type = 'purchase_complete')) AS abandoned
    FROM events
    WHERE product_id IS NOT NULL AND event_type IN ('product_view', 'add_to_cart')
    GROUP BY product_id
),
sold AS (SELECT * FROM top_products WHERE product_id IS NOT NULL)
SELECT coalesce(c.product_id, s.product_id) AS product_id,
       coalesce(views, 0)::BIGINT AS view_sessions, coalesce(carts, 0)::BIGINT AS cart_sessions,
       coalesce(abandoned, 0)::BIGINT AS abandoned_sessions,
       coalesce(s.order_count, 0)::BIGINT AS order_count, coalesce(s.units_sold, 0)::BIGINT AS units_sold,
       CASE WHEN views > 0 THEN (((20000 * carts + views) // (2 * views)) * 0.01)::DECIMAL(18,2) END AS cart_pct
FROM clicks c FULL JOIN sold s ON c.product_id = s.product_id
