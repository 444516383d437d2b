SELECT customer_id, count(*) FILTER (WHERE is_current) AS current_versions
FROM dim_customer GROUP BY customer_id HAVING count(*) FILTER (WHERE is_current) <> 1
