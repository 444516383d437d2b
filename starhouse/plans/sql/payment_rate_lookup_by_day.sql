SELECT p.payment_date, p.payment_count, r.currency_rate_sk, r.rate_date, r.effective_start_date, r.effective_end_date,
       r.rate_value
FROM (SELECT CAST(payment_date AS DATE) AS payment_date, count(*) AS payment_count
      FROM stg_payment WHERE payment_date IS NOT NULL GROUP BY 1) p
LEFT JOIN fact_currency_rate r ON r.currency_code = 'IDR'
     AND p.payment_date BETWEEN r.effective_start_date AND r.effective_end_date
