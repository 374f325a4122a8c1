-- One row per event_id: the copy with the smallest record offset.
WITH decoded AS (
    SELECT *,
           coalesce(regexp_full_match(record_value, '\s*'), true) AS is_blank,
           coalesce(CASE WHEN json_valid(record_value) THEN json_type(record_value::JSON) = 'OBJECT' END, false) AS is_object
    FROM click_records
),
parsed AS (
    SELECT *,
           CASE WHEN is_object THEN json_extract_string(record_value, '$.timestamp') END AS ts_text
    FROM decoded
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?')
                THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS event_ts
    FROM parsed
),
records AS (
    SELECT *,
           CASE WHEN is_blank THEN NULL WHEN NOT is_object THEN 'malformed'
                WHEN event_ts IS NULL THEN 'bad_timestamp' END AS reason
    FROM typed
),
events AS (
    SELECT record_offset, record_partition, record_key, received_at,
           json_extract_string(record_value, '$.event_id') AS event_id,
           json_extract_string(record_value, '$.session_id') AS session_id,
           json_extract_string(record_value, '$.user_id') AS user_id,
           json_extract_string(record_value, '$.event_type') AS event_type,
           json_extract_string(record_value, '$.product_id') AS product_id,
           json_extract_string(record_value, '$.page_url') AS page_url,
           event_ts,
           json_extract_string(record_value, '$.properties.traffic_source') AS traffic_source
    FROM records
    WHERE NOT is_blank AND reason IS NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY record_offset) AS rn
    FROM events WHERE event_id IS NOT NULL
)
SELECT event_id, record_offset, session_id, user_id, event_type, product_id, page_url, event_ts, received_at
FROM ranked WHERE rn = 1
