SELECT to_base64(unhex(sha256(CAST(actor_id AS VARCHAR)))) AS actor_sk, actor_id, first_name, last_name,
       first_name || ' ' || last_name AS full_name, last_update
FROM stg_actor
