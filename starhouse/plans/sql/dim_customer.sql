SELECT to_base64(unhex(sha256(CAST(h.customer_id AS VARCHAR) || '||'
           || strftime(h.effective_start_date, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(h.effective_start_date) % 1000000 <> 0
                   THEN '.' || rtrim(lpad(CAST(microsecond(h.effective_start_date) % 1000000 AS VARCHAR), 6, '0'), '0')
                   ELSE '' END
           || '+00'))) AS customer_sk,
       h.customer_id, h.store_id, h.first_name, h.last_name, h.first_name || ' ' || h.last_name AS full_name,
       h.email, a.address, a.phone, a.district, a.postal_code, ci.city, co.country, h.create_date, h.is_active,
       h.effective_start_date, h.effective_end_date, h.valid_to IS NULL AS is_current, h.last_update,
       TIMESTAMP '2026-07-02 00:00:00' AS __created_timestamp, TIMESTAMP '2026-07-02 00:00:00' AS __updated_timestamp
FROM (SELECT *,
             CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) = 1
                  THEN TIMESTAMP '1900-01-01 00:00:00' ELSE valid_from END AS effective_start_date,
             coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS effective_end_date
      FROM snapshot_customer_history) h
LEFT JOIN stg_address a ON a.address_id = h.address_id
LEFT JOIN stg_city ci ON ci.city_id = a.city_id
LEFT JOIN stg_country co ON co.country_id = ci.country_id
