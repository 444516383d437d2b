SELECT category_id, name AS category_name, last_update
FROM category
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY last_update DESC NULLS LAST, name DESC NULLS LAST) = 1 AND category_id IS NOT NULL
