SELECT CAST(m AS DATE) AS month, p.rate_date AS carried_from, p.rate
FROM generate_series((SELECT date_trunc('month', min(rate_date)) FROM stg_exchange_rate),
                     (SELECT date_trunc('month', max(rate_date)) FROM stg_exchange_rate),
                     INTERVAL 1 MONTH) g(m)
JOIN LATERAL (SELECT rate_date, rate FROM stg_exchange_rate WHERE rate_date < g.m
              ORDER BY rate_date DESC LIMIT 1) p ON true
WHERE NOT EXISTS (SELECT 1 FROM stg_exchange_rate e WHERE date_trunc('month', e.rate_date) = g.m)
