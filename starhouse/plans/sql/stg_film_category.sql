SELECT film_id, category_id, max(last_update) AS last_update
FROM film_category
WHERE film_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY film_id, category_id
