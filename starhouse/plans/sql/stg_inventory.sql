SELECT inventory_id, film_id, store_id, last_update
FROM inventory
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC NULLS LAST,
    film_id DESC NULLS LAST, store_id DESC NULLS LAST) = 1 AND inventory_id IS NOT NULL
