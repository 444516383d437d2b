SELECT address_id, address, address2, district, city_id, postal_code, phone, last_update
FROM address
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY last_update DESC NULLS LAST,
    address DESC NULLS LAST, address2 DESC NULLS LAST, district DESC NULLS LAST, city_id DESC NULLS LAST,
    postal_code DESC NULLS LAST, phone DESC NULLS LAST) = 1 AND address_id IS NOT NULL
