WITH months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month
    FROM stg_rental WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month, date_diff('month', c.cohort_month, m.month) AS months_since, count(*) AS active_customers,
       any_value(s.cohort_size) AS cohort_size, count(*) / any_value(s.cohort_size) AS retention
FROM months m JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2
