SELECT month, CAST(rank AS INTEGER) AS rank, film_id, rentals
FROM (SELECT month, film_id, rentals,
             row_number() OVER (PARTITION BY month ORDER BY rentals DESC, film_id ASC NULLS LAST) AS rank
      FROM (SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month, film_id, count(*) AS rentals
            FROM fact_rental GROUP BY 1, 2))
WHERE rank <= 10
