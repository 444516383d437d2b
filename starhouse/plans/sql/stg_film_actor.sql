SELECT film_id, actor_id, max(last_update) AS last_update
FROM film_actor
WHERE film_id IS NOT NULL AND actor_id IS NOT NULL
GROUP BY film_id, actor_id
