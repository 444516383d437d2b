SELECT CAST(payment_date AS DATE) AS dt, count(*) AS rows, sum(amount) AS amount_sum
FROM payment
WHERE CAST(payment_date AS DATE) >= DATE '2005-05-20' AND CAST(payment_date AS DATE) < DATE '2026-07-02'
GROUP BY 1
