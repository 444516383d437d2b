SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month, count(*) AS rentals,
       count(DISTINCT customer_id) AS customers
FROM stg_rental
WHERE rental_date IS NOT NULL
GROUP BY 1
