SELECT rental_id, film_id, days, allowed_rental_duration, days - allowed_rental_duration AS days_over
FROM (SELECT r.rental_id, f.film_id, f.allowed_rental_duration,
             CAST(CAST(r.return_date AS DATE) - CAST(r.rental_date AS DATE) AS BIGINT) AS days
      FROM stg_rental r
      JOIN stg_inventory i ON i.inventory_id = r.inventory_id
      JOIN stg_film f ON f.film_id = i.film_id
      WHERE r.rental_date IS NOT NULL AND r.return_date IS NOT NULL AND f.allowed_rental_duration IS NOT NULL)
WHERE days > allowed_rental_duration
