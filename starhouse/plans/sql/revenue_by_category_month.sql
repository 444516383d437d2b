SELECT c.category_id, CAST(date_trunc('month', f.payment_date) AS DATE) AS month, count(*) AS payment_count,
       CAST(sum(f.amount_usd) AS DECIMAL(38,9)) AS revenue_usd
FROM fact_payment f
LEFT JOIN film_primary_category c ON c.film_id = f.film_id
GROUP BY 1, 2
