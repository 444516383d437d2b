SELECT rental_id, rental_date, closed, last_update,
       CAST(floor(date_diff('microsecond', closed, last_update) / 86400000000.0) AS BIGINT) AS lag_days
FROM (SELECT *, coalesce(return_date, rental_date) AS closed FROM stg_rental
      WHERE rental_date IS NOT NULL AND last_update IS NOT NULL)
WHERE last_update > closed + INTERVAL 30 DAY
