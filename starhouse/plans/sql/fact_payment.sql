SELECT to_base64(unhex(sha256(CAST(p.payment_id AS VARCHAR)))) AS payment_sk, p.payment_id,
       c.customer_sk, p.customer_id, s.staff_sk, p.staff_id, i.film_id, i.store_id, p.rental_id,
       to_base64(unhex(sha256('USD'))) AS currency_sk,
       CAST(strftime(p.payment_date, '%Y%m%d') AS BIGINT) AS payment_date_id,
       CAST(p.payment_date AS DATE) AS payment_date, p.amount AS amount_usd, fx.rate_value AS amount_idr_rate,
       CAST(CAST(p.amount AS DECIMAL(19,9)) * CAST(fx.rate_value AS DECIMAL(18,9)) AS DECIMAL(38,9)) AS amount_idr,
       fx.rate_value IS NOT NULL AS has_rate, p.rental_id IS NOT NULL AS has_rental,
       TIMESTAMP '2026-07-02 00:00:00' AS __created_timestamp
FROM stg_payment p
LEFT JOIN stg_rental r ON r.rental_id = p.rental_id
LEFT JOIN stg_inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN fact_currency_rate fx ON fx.currency_code = 'IDR'
     AND CAST(p.payment_date AS DATE) BETWEEN fx.effective_start_date AND fx.effective_end_date
LEFT JOIN dim_customer c ON c.customer_id = p.customer_id
     AND c.effective_start_date <= p.payment_date AND p.payment_date < c.effective_end_date
LEFT JOIN dim_staff s ON s.staff_id = p.staff_id
     AND s.effective_start_date <= p.payment_date AND p.payment_date < s.effective_end_date
