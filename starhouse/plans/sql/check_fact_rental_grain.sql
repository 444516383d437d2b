SELECT rental_id, count(*) AS row_count FROM fact_rental GROUP BY rental_id HAVING count(*) > 1
