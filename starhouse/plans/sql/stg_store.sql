SELECT store_id, manager_staff_id, address_id, last_update
FROM store
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY last_update DESC NULLS LAST, manager_staff_id DESC NULLS LAST, address_id DESC NULLS LAST) = 1 AND store_id IS NOT NULL
