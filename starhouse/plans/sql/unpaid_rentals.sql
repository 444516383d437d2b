SELECT r.rental_id, r.customer_id, r.rental_date, r.return_date, i.store_id
FROM stg_rental r
JOIN stg_inventory i ON i.inventory_id = r.inventory_id
WHERE NOT EXISTS (SELECT 1 FROM stg_payment p WHERE p.rental_id = r.rental_id)
