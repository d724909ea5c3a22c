WITH o AS (SELECT order_number, sum(sales_amount) AS v, min(order_date) AS d FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f GROUP BY 1)
SELECT CAST(year(d) AS INTEGER) AS order_year,
       CASE WHEN v IS NULL THEN 'unknown' WHEN v < 0 THEN 'negative' WHEN v < 100 THEN '0-99' WHEN v < 500 THEN '100-499'
            WHEN v < 1000 THEN '500-999' WHEN v < 5000 THEN '1000-4999' ELSE '5000+' END AS value_band,
       count(*) AS orders, CAST(sum(v) AS BIGINT) AS revenue
FROM o GROUP BY 1, 2 ORDER BY 1, 2
