WITH labelled AS (
    SELECT year(f.payment_date) AS year, co.country AS store_country, ca.category_name, la.language_name,
           f.customer_id, f.amount_usd
    FROM fact_payment f
    LEFT JOIN stg_store s ON s.store_id = f.store_id
    LEFT JOIN stg_address a ON a.address_id = s.address_id
    LEFT JOIN stg_city ci ON ci.city_id = a.city_id
    LEFT JOIN stg_country co ON co.country_id = ci.country_id
    LEFT JOIN film_primary_category pc ON pc.film_id = f.film_id
    LEFT JOIN stg_category ca ON ca.category_id = pc.category_id
    LEFT JOIN stg_film fi ON fi.film_id = f.film_id
    LEFT JOIN stg_language la ON la.language_id = fi.language_id
    WHERE f.payment_date IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END,
                 CASE WHEN grouping(store_country) = 0 THEN 'store_country' END,
                 CASE WHEN grouping(category_name) = 0 THEN 'category_name' END,
                 CASE WHEN grouping(language_name) = 0 THEN 'language_name' END) AS level,
       year, store_country, category_name, language_name, count(*) AS payment_count,
       count(DISTINCT customer_id) AS customers, CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,9)) AS revenue_usd
FROM labelled
GROUP BY CUBE (year, store_country, category_name, language_name)
