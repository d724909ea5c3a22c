WITH c AS (SELECT p.category, p.product_line, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue, count(DISTINCT f.order_number) AS total_orders
           FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2),
t AS (SELECT *, sum(total_revenue) OVER (PARTITION BY category) AS cat FROM c)
SELECT category, product_line, total_revenue, total_orders, CAST(CASE WHEN CAST((cat) AS HUGEINT) IS NULL OR CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((cat) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) * sign(CAST((cat) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) + abs(CAST((cat) AS HUGEINT))) // (2 * abs(CAST((cat) AS HUGEINT)))) END / 100.0 AS DECIMAL(10,2)) AS pct_of_category
FROM t ORDER BY category NULLS FIRST, pct_of_category DESC NULLS LAST, product_line
