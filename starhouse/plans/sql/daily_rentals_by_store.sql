SELECT rental_date, store_id, count(*) AS rentals, count(*) FILTER (WHERE is_returned) AS returned,
       count(*) FILTER (WHERE is_paid) AS paid, CAST(sum(total_paid_usd) AS DECIMAL(38,9)) AS revenue_usd
FROM fact_rental
GROUP BY 1, 2
