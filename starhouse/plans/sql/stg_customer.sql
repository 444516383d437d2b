SELECT customer_id, store_id, first_name, last_name, email, address_id, activebool AS is_active,
       create_date, last_update
FROM renter
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC NULLS LAST,
    store_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
    address_id DESC NULLS LAST, activebool DESC NULLS LAST, create_date DESC NULLS LAST) = 1
  AND customer_id IS NOT NULL
