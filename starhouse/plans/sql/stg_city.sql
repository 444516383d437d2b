SELECT city_id, city, country_id, last_update
FROM city
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY last_update DESC NULLS LAST,
    city DESC NULLS LAST, country_id DESC NULLS LAST) = 1 AND city_id IS NOT NULL
