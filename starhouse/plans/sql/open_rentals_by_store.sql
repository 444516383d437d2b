SELECT i.store_id, count(*) AS open_rentals, count(DISTINCT r.customer_id) AS open_customers
FROM stg_rental r
LEFT JOIN stg_inventory i ON i.inventory_id = r.inventory_id
WHERE r.rental_date <= TIMESTAMP '2026-06-30 00:00:00'
  AND (r.return_date IS NULL OR r.return_date > TIMESTAMP '2026-06-30 00:00:00')
GROUP BY i.store_id
