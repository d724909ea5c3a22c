WITH c AS (SELECT product_key, first(product_name) AS product_name, first(category) AS category,
                  CAST(sum(sales_amount) AS BIGINT) AS total_revenue, count(DISTINCT order_number) AS total_orders
           FROM (SELECT f.*, p.category, p.subcategory, p.product_name, p.cost FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_products p ON f.product_key = p.product_key) f GROUP BY product_key),
g AS (SELECT *, sum(total_revenue) OVER (PARTITION BY category) AS gs, count(total_revenue) OVER (PARTITION BY category) AS gn FROM c)
SELECT product_key, product_name, category, total_revenue, total_orders, CAST(CASE WHEN CAST((gn) AS HUGEINT) IS NULL OR CAST((gs) AS HUGEINT) IS NULL OR CAST((gn) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((gs) AS HUGEINT)) * sign(CAST((gn) AS HUGEINT)) * ((200 * abs(CAST((gs) AS HUGEINT)) + abs(CAST((gn) AS HUGEINT))) // (2 * abs(CAST((gn) AS HUGEINT)))) END / 100.0 AS DECIMAL(21,2)) AS avg_revenue_per_category,
       CAST(CASE WHEN CAST((gn) AS HUGEINT) IS NULL OR CAST((CAST(total_revenue AS HUGEINT) * gn - gs) AS HUGEINT) IS NULL OR CAST((gn) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((CAST(total_revenue AS HUGEINT) * gn - gs) AS HUGEINT)) * sign(CAST((gn) AS HUGEINT)) * ((200 * abs(CAST((CAST(total_revenue AS HUGEINT) * gn - gs) AS HUGEINT)) + abs(CAST((gn) AS HUGEINT))) // (2 * abs(CAST((gn) AS HUGEINT)))) END / 100.0 AS DECIMAL(21,2)) AS revenue_vs_category_avg,
       CASE WHEN CAST(total_revenue AS HUGEINT) * gn > gs THEN 'Above Average' WHEN CAST(total_revenue AS HUGEINT) * gn < gs THEN 'Below Average' ELSE 'Average' END AS performance
FROM g ORDER BY category NULLS FIRST, total_revenue DESC NULLS LAST, product_key
