SELECT film_id, title, description, release_year, language_id, rental_duration AS allowed_rental_duration,
       CAST(rental_rate AS DECIMAL(38,9)) AS rental_rate, length,
       CAST(replacement_cost AS DECIMAL(38,9)) AS replacement_cost, rating, last_update
FROM film
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY last_update DESC NULLS LAST,
    title DESC NULLS LAST, description DESC NULLS LAST, release_year DESC NULLS LAST,
    language_id DESC NULLS LAST, rental_duration DESC NULLS LAST, rental_rate DESC NULLS LAST,
    length DESC NULLS LAST, replacement_cost DESC NULLS LAST, rating DESC NULLS LAST) = 1
  AND film_id IS NOT NULL
