SELECT store_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payment_count,
       CAST(sum(amount_usd) AS DECIMAL(38,9)) AS revenue_usd,
       CAST(coalesce(sum(amount_idr), 0) AS DECIMAL(38,9)) AS revenue_idr,
       count(*) FILTER (WHERE amount_idr_rate IS NULL) AS unconverted_count
FROM fact_payment
GROUP BY 1, 2
