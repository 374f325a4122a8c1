-- Revenue per order date and traffic source of the session that placed the order.
WITH events AS (
    SELECT record_offset, record_value::JSON AS v, record_value ->> '$.session_id' AS session_id,
           CAST(record_value ->> '$.timestamp' AS TIMESTAMPTZ) AS event_ts
    FROM (
        SELECT r.record_offset, CASE WHEN json_valid(r.record_value) THEN r.record_value END AS record_value
        FROM click_records r ANTI JOIN clickstream_rejects x ON r.record_offset = x.record_offset
        WHERE NOT regexp_full_match(r.record_value, '\s*')
    )
    WHERE record_value ->> '$.session_id' IS NOT NULL
),
placed AS (
    SELECT v ->> '$.properties.order_id' AS order_id, session_id
    FROM events
    WHERE v ->> '$.event_type' = 'purchase_complete' AND json_type(v, '$.properties.order_id') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, record_offset) = 1
),
sources AS (
    SELECT session_id, v ->> '$.properties.traffic_source' AS traffic_source
    FROM events
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_ts, record_offset) = 1
)
SELECT o.order_date, p.order_id IS NOT NULL AS attributed, s.traffic_source,
       count(*)::BIGINT AS orders, sum(o.total_amount)::DECIMAL(18,2) AS revenue
FROM clean_orders o LEFT JOIN placed p ON o.order_id = p.order_id LEFT JOIN sources s ON p.session_id = s.session_id
WHERE NOT o.is_cancelled
GROUP BY ALL
