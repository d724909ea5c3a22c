WITH y AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_revenue
           FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f GROUP BY 1),
l AS (SELECT order_year, total_revenue, lag(total_revenue) OVER (ORDER BY order_year) AS prev_year_revenue FROM y)
SELECT order_year, total_revenue, prev_year_revenue, total_revenue - prev_year_revenue AS yoy_change,
       CAST(CASE WHEN CAST((prev_year_revenue) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(((total_revenue - prev_year_revenue)) AS HUGEINT)) * sign(CAST((prev_year_revenue) AS HUGEINT)) * (abs(CAST(((total_revenue - prev_year_revenue)) AS HUGEINT)) // abs(CAST((prev_year_revenue) AS HUGEINT))) END AS BIGINT) * 100 AS yoy_pct_change
FROM l ORDER BY 1
