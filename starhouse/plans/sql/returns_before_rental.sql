SELECT rental_id, rental_date, return_date,
       date_diff('microsecond', return_date, rental_date) / 3600000000.0 AS hours_early
FROM stg_rental
WHERE return_date IS NOT NULL AND return_date < rental_date
