WITH c AS (SELECT customer_key, first(first_name) AS first_name, first(last_name) AS last_name,
                  CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM (SELECT f.*, c.country, c.first_name, c.last_name, c.birthdate FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_customers c ON f.customer_key = c.customer_key) f GROUP BY customer_key),
a AS (SELECT CAST(CASE WHEN CAST((n) AS HUGEINT) IS NULL OR CAST((s) AS HUGEINT) IS NULL OR CAST((n) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((s) AS HUGEINT)) * sign(CAST((n) AS HUGEINT)) * ((200 * abs(CAST((s) AS HUGEINT)) + abs(CAST((n) AS HUGEINT))) // (2 * abs(CAST((n) AS HUGEINT)))) END / 100.0 AS DECIMAL(21,2)) AS avg_revenue FROM (SELECT sum(total_revenue) AS s, count(total_revenue) AS n FROM c))
SELECT customer_key, first_name, last_name, total_revenue, avg_revenue,
       CAST(total_revenue - avg_revenue AS DECIMAL(21,2)) AS revenue_vs_avg,
       CASE WHEN total_revenue > avg_revenue THEN 'Above Average' WHEN total_revenue < avg_revenue THEN 'Below Average' ELSE 'Average' END AS performance
FROM c, a ORDER BY total_revenue DESC NULLS LAST, customer_key
