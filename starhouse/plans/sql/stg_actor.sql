SELECT actor_id, first_name, last_name, last_update
FROM actor
QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY last_update DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST) = 1 AND actor_id IS NOT NULL
