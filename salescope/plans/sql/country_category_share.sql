WITH c AS (SELECT country, category, CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM (SELECT f.*, p.category, p.subcategory, c.country FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_products p ON f.product_key = p.product_key JOIN dim_customers c ON f.customer_key = c.customer_key) f GROUP BY 1, 2),
t AS (SELECT *, sum(total_revenue) OVER () AS tot, sum(total_revenue) OVER (PARTITION BY country) AS ctry FROM c)
SELECT country, category, total_revenue, CAST(CASE WHEN CAST((ctry) AS HUGEINT) IS NULL OR CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((ctry) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) * sign(CAST((ctry) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) + abs(CAST((ctry) AS HUGEINT))) // (2 * abs(CAST((ctry) AS HUGEINT)))) END / 100.0 AS DECIMAL(10,2)) AS pct_of_country, CAST(CASE WHEN CAST((tot) AS HUGEINT) IS NULL OR CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((tot) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) * sign(CAST((tot) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) + abs(CAST((tot) AS HUGEINT))) // (2 * abs(CAST((tot) AS HUGEINT)))) END / 100.0 AS DECIMAL(10,2)) AS pct_of_total
FROM t ORDER BY country NULLS FIRST, pct_of_country DESC, category
