SELECT b.actor_id, sum(CAST(r.revenue AS DOUBLE) * CAST(b.weight AS DOUBLE)) AS allocated_usd,
       count(DISTINCT b.film_id) AS film_count
FROM (SELECT film_id, sum(amount_usd) AS revenue FROM fact_payment WHERE film_id IS NOT NULL GROUP BY film_id) r
JOIN bridge_film_actor b ON b.film_id = r.film_id
GROUP BY b.actor_id
