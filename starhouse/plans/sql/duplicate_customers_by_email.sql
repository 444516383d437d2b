SELECT email_key, count(DISTINCT customer_id) AS customers, min(customer_id) AS first_customer_id
FROM (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM stg_customer)
WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key
HAVING count(DISTINCT customer_id) >= 2
