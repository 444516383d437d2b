SELECT language_id, name AS language_name, last_update
FROM language
QUALIFY row_number() OVER (PARTITION BY language_id ORDER BY last_update DESC NULLS LAST, name DESC NULLS LAST) = 1 AND language_id IS NOT NULL
