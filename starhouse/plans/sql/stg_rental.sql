SELECT rental_id, inventory_id, customer_id, staff_id, rental_date, return_date, last_update
FROM rental
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
    inventory_id DESC NULLS LAST, customer_id DESC NULLS LAST, staff_id DESC NULLS LAST,
    rental_date DESC NULLS LAST, return_date DESC NULLS LAST) = 1 AND rental_id IS NOT NULL
