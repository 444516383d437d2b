SELECT rate_date, currency, CAST(rate AS DECIMAL(38,9)) AS rate, loaded_at
FROM exchange_rate
QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY loaded_at DESC NULLS LAST,
    currency DESC NULLS LAST, rate DESC NULLS LAST) = 1 AND rate_date IS NOT NULL
