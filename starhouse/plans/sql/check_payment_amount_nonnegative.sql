SELECT payment_id, amount_usd FROM fact_payment WHERE amount_usd < 0
