-- Of the customers who first ordered in a month, how many ordered in each later month.
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM clean_orders WHERE NOT is_cancelled AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month, date_diff('month', f.cohort_month, a.month)::INTEGER AS months_since,
       s.cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS customers,
       (((20000 * count(*) + s.cohort_size) // (2 * s.cohort_size)) * 0.01)::DECIMAL(18,2) AS retention_pct
FROM active a JOIN first f ON a.customer_id = f.customer_id JOIN sizes s ON f.cohort_month = s.cohort_month
GROUP BY f.cohort_month, a.month, s.cohort_size
