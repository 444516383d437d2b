SELECT country_id, country, last_update
FROM country
QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY last_update DESC NULLS LAST,
    country DESC NULLS LAST) = 1 AND country_id IS NOT NULL
