SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update,
       CAST(rental_date AS DATE) AS dt
FROM rental
WHERE CAST(rental_date AS DATE) >= DATE '2005-06-01' AND CAST(rental_date AS DATE) < DATE '2005-07-01'
