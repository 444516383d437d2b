SELECT d.date, CAST(strftime(d.date, '%Y%m%d') AS BIGINT) AS date_id, dayname(d.date) AS day_name,
       monthname(d.date) AS month_name, dayofweek(d.date) + 1 AS day_of_week,
       dayofweek(d.date) IN (0, 6) AS is_weekend, count(f.rental_date) AS rentals
FROM (SELECT CAST(unnest(generate_series(min(rental_date), max(rental_date), INTERVAL 1 DAY)) AS DATE) AS date
      FROM fact_rental) d
LEFT JOIN fact_rental f ON f.rental_date = d.date
GROUP BY d.date
