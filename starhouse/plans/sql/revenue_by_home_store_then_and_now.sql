WITH paid AS (
    SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, coalesce(p.amount, 0) AS amount,
           t.store_id AS store_then, n.store_id AS store_now
    FROM stg_payment p
    LEFT JOIN dim_customer t ON t.customer_id = p.customer_id
         AND t.effective_start_date <= p.payment_date AND p.payment_date < t.effective_end_date
    LEFT JOIN dim_customer n ON n.customer_id = p.customer_id AND n.is_current
    WHERE p.payment_date IS NOT NULL),
ways AS (SELECT month, store_then AS home_store_id, amount, 1 AS was, 0 AS now FROM paid
         UNION ALL SELECT month, store_now, amount, 0, 1 FROM paid)
SELECT month, home_store_id, CAST(sum(was) AS BIGINT) AS payments_then,
       CAST(sum(amount * was) AS DECIMAL(38,9)) AS revenue_then_usd, CAST(sum(now) AS BIGINT) AS payments_now,
       CAST(sum(amount * now) AS DECIMAL(38,9)) AS revenue_now_usd
FROM ways GROUP BY 1, 2
