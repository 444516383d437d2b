SELECT to_base64(unhex(sha256(coalesce(currency, '__NULL__') || '||' || CAST(effective_start_date AS VARCHAR))))
           AS currency_rate_sk,
       CASE WHEN currency IN ('USD', 'IDR') THEN to_base64(unhex(sha256(currency))) END AS currency_sk,
       currency AS currency_code, rate AS rate_value, rate_date, effective_start_date, effective_end_date,
       effective_end_date = DATE '9999-12-31' AS is_current, loaded_at
FROM (SELECT *,
             CASE WHEN row_number() OVER w = 1 THEN DATE '1900-01-01' ELSE rate_date END AS effective_start_date,
             coalesce(CAST(lead(rate_date) OVER w - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS effective_end_date
      FROM stg_exchange_rate
      WINDOW w AS (PARTITION BY currency ORDER BY rate_date))
