SELECT payment_id, payment_date, amount_usd FROM fact_payment WHERE amount_idr_rate IS NULL
