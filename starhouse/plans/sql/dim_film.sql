SELECT to_base64(unhex(sha256(CAST(f.film_id AS VARCHAR)))) AS film_sk, f.film_id, f.title, f.description, f.release_year,
       l.language_name, c.category_name, f.allowed_rental_duration, f.rental_rate, f.length, f.replacement_cost, f.rating,
       f.last_update, f.language_id, p.category_id
FROM stg_film f
LEFT JOIN stg_language l ON l.language_id = f.language_id
LEFT JOIN film_primary_category p ON p.film_id = f.film_id
LEFT JOIN stg_category c ON c.category_id = p.category_id
