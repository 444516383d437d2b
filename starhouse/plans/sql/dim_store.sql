SELECT to_base64(unhex(sha256(CAST(s.store_id AS VARCHAR)))) AS store_sk, s.store_id, s.manager_staff_id,
       m.first_name || ' ' || m.last_name AS manager_name, a.address, a.district, a.postal_code, a.phone, ci.city,
       co.country, s.last_update
FROM stg_store s
LEFT JOIN stg_staff m ON m.staff_id = s.manager_staff_id
LEFT JOIN stg_address a ON a.address_id = s.address_id
LEFT JOIN stg_city ci ON ci.city_id = a.city_id
LEFT JOIN stg_country co ON co.country_id = ci.country_id
