SELECT p.payment_id, p.rental_id, p.amount, p.payment_date
FROM stg_payment p
WHERE p.rental_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_rental r WHERE r.rental_id = p.rental_id)
