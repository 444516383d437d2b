SELECT staff_id, first_name, last_name, email, address_id, store_id, username, active AS is_active, last_update
FROM staff
QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY last_update DESC NULLS LAST,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, address_id DESC NULLS LAST,
    store_id DESC NULLS LAST, username DESC NULLS LAST, active DESC NULLS LAST) = 1 AND staff_id IS NOT NULL
