SELECT to_base64(unhex(sha256(CAST(film_id AS VARCHAR)))) AS film_sk,
       to_base64(unhex(sha256(CAST(actor_id AS VARCHAR)))) AS actor_sk, film_id, actor_id,
       count(*) OVER (PARTITION BY film_id) AS actor_count,
       CAST(1 / CAST(count(*) OVER (PARTITION BY film_id) AS DECIMAL(38,18)) AS DECIMAL(38,9)) AS weight
FROM stg_film_actor
