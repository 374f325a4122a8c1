-- Non-blank clickstream records that could not be decoded, with the reason.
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
)
SELECT record_offset, record_key, reason, record_value, received_at
FROM records WHERE NOT is_blank AND reason IS NOT NULL
