SELECT payment_id, customer_id, staff_id, rental_id, CAST(amount AS DECIMAL(38,9)) AS amount, payment_date
FROM payment
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_date DESC NULLS LAST,
    customer_id DESC NULLS LAST, staff_id DESC NULLS LAST, rental_id DESC NULLS LAST,
    amount DESC NULLS LAST) = 1 AND payment_id IS NOT NULL
