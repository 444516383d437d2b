SELECT b.bounds, v.customer_id, v.effective_start_date, v.effective_end_date, v.next_start_date
FROM (SELECT customer_id, effective_start_date, effective_end_date,
             lead(effective_start_date) OVER (PARTITION BY customer_id ORDER BY effective_start_date)
                 AS next_start_date
      FROM dim_customer) v
JOIN (VALUES ('closed'), ('half_open')) b(bounds)
  ON (b.bounds = 'closed' AND v.effective_end_date >= v.next_start_date)
  OR (b.bounds = 'half_open' AND v.effective_end_date > v.next_start_date)
