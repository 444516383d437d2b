SELECT newest, age_days,
       CASE WHEN age_days IS NULL OR age_days > 90 THEN 'error' WHEN age_days > 30 THEN 'warn' ELSE 'pass' END
           AS status
FROM (SELECT max(last_update) AS newest,
             CAST(floor(date_diff('microsecond', max(last_update), TIMESTAMP '2026-08-15 00:00:00')
                        / 86400000000.0) AS BIGINT) AS age_days
      FROM rental)
