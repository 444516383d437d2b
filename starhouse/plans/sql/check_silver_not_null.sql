SELECT 'stg_rental' AS model, 'inventory_id' AS column_name, CAST(rental_id AS VARCHAR) AS key
FROM stg_rental WHERE inventory_id IS NULL
UNION ALL SELECT 'stg_rental', 'customer_id', CAST(rental_id AS VARCHAR) FROM stg_rental WHERE customer_id IS NULL
UNION ALL SELECT 'stg_payment', 'customer_id', CAST(payment_id AS VARCHAR) FROM stg_payment WHERE customer_id IS NULL
UNION ALL SELECT 'stg_payment', 'amount', CAST(payment_id AS VARCHAR) FROM stg_payment WHERE amount IS NULL
UNION ALL SELECT 'stg_inventory', 'film_id', CAST(inventory_id AS VARCHAR) FROM stg_inventory WHERE film_id IS NULL
UNION ALL SELECT 'stg_inventory', 'store_id', CAST(inventory_id AS VARCHAR) FROM stg_inventory WHERE store_id IS NULL
UNION ALL SELECT 'stg_exchange_rate', 'rate', CAST(rate_date AS VARCHAR) FROM stg_exchange_rate WHERE rate IS NULL
