WITH c AS (SELECT category, subcategory, CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM (SELECT f.*, p.category, p.subcategory, p.product_name, p.cost FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_products p ON f.product_key = p.product_key) f GROUP BY 1, 2),
t AS (SELECT *, sum(total_revenue) OVER () AS tot, sum(total_revenue) OVER (PARTITION BY category) AS cat FROM c)
SELECT category, subcategory, total_revenue, CAST(CASE WHEN CAST((tot) AS HUGEINT) IS NULL OR CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((tot) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) * sign(CAST((tot) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) + abs(CAST((tot) AS HUGEINT))) // (2 * abs(CAST((tot) AS HUGEINT)))) END / 100.0 AS DECIMAL(10,2)) AS pct_of_total,
       CAST(CASE WHEN CAST((cat) AS HUGEINT) IS NULL OR CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((cat) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) * sign(CAST((cat) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) + abs(CAST((cat) AS HUGEINT))) // (2 * abs(CAST((cat) AS HUGEINT)))) END / 100.0 AS DECIMAL(10,2)) AS pct_of_category
FROM t ORDER BY category NULLS FIRST, pct_of_category DESC, subcategory
