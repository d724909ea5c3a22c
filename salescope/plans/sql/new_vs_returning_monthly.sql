WITH a AS (SELECT DISTINCT customer_key, date_trunc('month', order_date) AS m FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f WHERE customer_key IS NOT NULL),
c AS (SELECT customer_key, min(m) AS first_m FROM a GROUP BY 1)
SELECT CAST(year(m) AS INTEGER) AS order_year, CAST(month(m) AS INTEGER) AS order_month, count(*) AS active_customers,
       CAST(count(*) FILTER (WHERE m = first_m) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE m <> first_m) AS BIGINT) AS returning_customers
FROM a JOIN c USING (customer_key) GROUP BY 1, 2 ORDER BY 1, 2
