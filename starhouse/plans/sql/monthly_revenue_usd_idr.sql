SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, count(*) AS payment_count,
       CAST(sum(p.amount) AS DECIMAL(38,9)) AS revenue_usd,
       CAST(sum(CAST(CAST(p.amount AS DECIMAL(19,9)) * CAST(fx.rate_value AS DECIMAL(18,9)) AS DECIMAL(38,9)))
            AS DECIMAL(38,9)) AS revenue_idr,
       count(fx.rate_value) AS converted_count
FROM stg_payment p
LEFT JOIN fact_currency_rate fx ON fx.currency_code = 'IDR'
     AND CAST(p.payment_date AS DATE) BETWEEN fx.effective_start_date AND fx.effective_end_date
WHERE p.payment_date IS NOT NULL
GROUP BY 1
