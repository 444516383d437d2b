SELECT p.payment_id, p.rental_id, p.customer_id AS payment_customer_id, r.customer_id AS rental_customer_id
FROM stg_payment p
JOIN stg_rental r ON r.rental_id = p.rental_id
WHERE p.customer_id IS DISTINCT FROM r.customer_id
