WITH c AS (SELECT category, CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM (SELECT f.*, p.category, p.subcategory, p.product_name, p.cost FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_products p ON f.product_key = p.product_key) f GROUP BY category),
t AS (SELECT *, CAST(sum(total_revenue) OVER () AS BIGINT) AS overall_revenue FROM c)
SELECT category, total_revenue, overall_revenue, CAST(CASE WHEN CAST((overall_revenue) AS HUGEINT) IS NULL OR CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((overall_revenue) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) * sign(CAST((overall_revenue) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) + abs(CAST((overall_revenue) AS HUGEINT))) // (2 * abs(CAST((overall_revenue) AS HUGEINT)))) END / 100.0 AS DECIMAL(10,2)) AS pct_of_total FROM t ORDER BY pct_of_total DESC, category
