SELECT rental_id, true AS is_paid, count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(38,9)) AS total_paid_usd
FROM stg_payment
WHERE rental_id IS NOT NULL
GROUP BY rental_id
