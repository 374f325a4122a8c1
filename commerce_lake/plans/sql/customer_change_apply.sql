-- Current customers from the customers change feed.
WITH changes AS (
    SELECT record_value::JSON AS v
    FROM change_records
    WHERE topic = 'shopdb.source_data.customers' AND record_value IS NOT NULL AND json_valid(record_value)
),
decoded AS (
    SELECT coalesce(v -> 'after' ->> 'customer_id', v -> 'before' ->> 'customer_id') AS change_key,
           TRY_CAST(v -> 'source' ->> 'lsn' AS BIGINT) AS last_lsn,
           v ->> 'op' AS op,
           v -> 'after' ->> 'customer_id' AS customer_id,
           v -> 'after' ->> 'email' AS email,
           v -> 'after' ->> 'first_name' AS first_name,
           v -> 'after' ->> 'last_name' AS last_name,
           v -> 'after' ->> 'city' AS city,
           v -> 'after' ->> 'country' AS country,
           v -> 'after' ->> 'segment' AS segment,
           TRY_CAST(v -> 'after' ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
           TRY_CAST(v -> 'after' ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at
    FROM changes
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY change_key ORDER BY last_lsn DESC NULLS LAST, op DESC NULLS LAST, customer_id DESC NULLS LAST, email DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, segment DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn
    FROM decoded
)
SELECT customer_id, email, first_name, last_name, city, country, segment, created_at, updated_at, last_lsn
FROM ranked
WHERE rn = 1 AND change_key IS NOT NULL AND coalesce(op <> 'd', true)
