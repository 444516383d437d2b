SELECT 'renter' AS table_name, 'loaded' AS status, (SELECT count(*) FROM renter) AS row_count
UNION ALL SELECT 'address', 'loaded', (SELECT count(*) FROM address)
UNION ALL SELECT 'city', 'loaded', (SELECT count(*) FROM city)
UNION ALL SELECT 'country', 'loaded', (SELECT count(*) FROM country)
UNION ALL SELECT 'staff', 'loaded', (SELECT count(*) FROM staff)
UNION ALL SELECT 'film', 'loaded', (SELECT count(*) FROM film)
UNION ALL SELECT 'film_actor', 'loaded', (SELECT count(*) FROM film_actor)
UNION ALL SELECT 'film_category', 'loaded', (SELECT count(*) FROM film_category)
UNION ALL SELECT 'inventory', 'loaded', (SELECT count(*) FROM inventory)
UNION ALL SELECT 'exchange_rate', 'loaded', (SELECT count(*) FROM exchange_rate)
