WITH y AS (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_revenue
           FROM (SELECT f.*, p.category, p.subcategory, p.product_name, p.cost FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_products p ON f.product_key = p.product_key) f GROUP BY 1, 2),
l AS (SELECT *, lag(total_revenue) OVER (PARTITION BY category ORDER BY order_year) AS prev_year_revenue FROM y)
SELECT category, order_year, total_revenue, prev_year_revenue, total_revenue - prev_year_revenue AS yoy_change,
       CAST(CASE WHEN CAST((prev_year_revenue) AS HUGEINT) IS NULL OR CAST((100 * CAST((total_revenue - prev_year_revenue) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((prev_year_revenue) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((total_revenue - prev_year_revenue) AS HUGEINT)) AS HUGEINT)) * sign(CAST((prev_year_revenue) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((total_revenue - prev_year_revenue) AS HUGEINT)) AS HUGEINT)) + abs(CAST((prev_year_revenue) AS HUGEINT))) // (2 * abs(CAST((prev_year_revenue) AS HUGEINT)))) END / 100.0 AS DECIMAL(21,2)) AS yoy_pct_change
FROM l ORDER BY category NULLS FIRST, order_year
