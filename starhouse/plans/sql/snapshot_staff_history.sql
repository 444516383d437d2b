SELECT staff_id, first_name, last_name, email, address_id, store_id, username, active AS is_active, last_update,
       last_update AS valid_from,
       lead(last_update) OVER (PARTITION BY staff_id ORDER BY last_update) AS valid_to
FROM (SELECT * FROM staff
      WHERE staff_id IS NOT NULL AND last_update IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY staff_id, last_update ORDER BY first_name DESC NULLS LAST,
          last_name DESC NULLS LAST, email DESC NULLS LAST, address_id DESC NULLS LAST,
          store_id DESC NULLS LAST, username DESC NULLS LAST, active DESC NULLS LAST) = 1)
