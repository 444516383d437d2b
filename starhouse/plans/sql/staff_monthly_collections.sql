SELECT f.staff_id, CAST(date_trunc('month', f.payment_date) AS DATE) AS month, count(*) AS payment_count,
       CAST(sum(f.amount_usd) AS DECIMAL(38,9)) AS amount_usd, count(f.staff_sk) AS versioned_count,
       count(*) FILTER (WHERE s.is_current) AS current_version_count
FROM fact_payment f
LEFT JOIN dim_staff s ON s.staff_sk = f.staff_sk
GROUP BY 1, 2
