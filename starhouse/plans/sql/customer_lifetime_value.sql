SELECT f.customer_id, count(*) AS payment_count, CAST(sum(f.amount_usd) AS DECIMAL(38,9)) AS total_usd,
       CAST(coalesce(sum(f.amount_idr), 0) AS DECIMAL(38,9)) AS total_idr,
       min(p.payment_date) AS first_payment, max(p.payment_date) AS last_payment
FROM fact_payment f
JOIN stg_payment p ON p.payment_id = f.payment_id
WHERE f.customer_id IS NOT NULL
GROUP BY f.customer_id
