WITH quotes AS (
    SELECT currency, rate_date, rate FROM exchange_rate
    WHERE rate_date IS NOT NULL AND rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency, rate_date
                               ORDER BY loaded_at DESC NULLS LAST, rate DESC NULLS LAST) = 1),
months AS (
    SELECT CAST(m AS DATE) AS m
    FROM generate_series(TIMESTAMP '2004-12-01', TIMESTAMP '2026-08-01', INTERVAL 1 MONTH) g(m))
SELECT months.m AS rate_date, q.rate_date AS actual_rate_date, q.currency, CAST(q.rate AS DECIMAL(12,4)) AS rate
FROM months
JOIN quotes q ON q.rate_date <= months.m
QUALIFY row_number() OVER (PARTITION BY q.currency, months.m ORDER BY q.rate_date DESC) = 1
