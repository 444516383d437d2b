SELECT i.inventory_id, i.film_id, i.store_id, count(f.rental_id) AS rentals,
       CAST(coalesce(sum(f.actual_rental_duration) FILTER (WHERE f.is_returned), 0) AS BIGINT) AS rented_days,
       min(f.rental_date) AS first_rental, max(f.rental_date) AS last_rental
FROM stg_inventory i
LEFT JOIN fact_rental f ON f.inventory_id = i.inventory_id
GROUP BY i.inventory_id, i.film_id, i.store_id
