SELECT payment_id, count(*) AS distinct_rows, count(DISTINCT CAST(payment_date AS DATE)) AS distinct_days,
       max(payment_date) AS kept_date, count(*) FILTER (WHERE at_kept) >= 2 AS tied
FROM (SELECT *, payment_date = max(payment_date) OVER (PARTITION BY payment_id) AS at_kept
      FROM (SELECT DISTINCT * FROM payment WHERE payment_id IS NOT NULL))
GROUP BY payment_id
HAVING count(*) >= 2
