SELECT film_id, rating FROM stg_film
WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
