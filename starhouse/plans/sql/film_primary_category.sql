SELECT f.film_id, min(fc.category_id) AS category_id, count(DISTINCT fc.category_id) AS category_count
FROM stg_film f
LEFT JOIN stg_film_category fc ON fc.film_id = f.film_id
GROUP BY f.film_id
