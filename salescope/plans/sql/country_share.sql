WITH c AS (SELECT country, CAST(sum(sales_amount) AS BIGINT) AS total_revenue, count(DISTINCT customer_key) AS total_customers
           FROM (SELECT f.*, c.country, c.first_name, c.last_name, c.birthdate FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_customers c ON f.customer_key = c.customer_key) f GROUP BY country),
t AS (SELECT *, CAST(sum(total_revenue) OVER () AS BIGINT) AS overall_revenue FROM c)
SELECT country, total_revenue, total_customers, overall_revenue, CAST(CASE WHEN CAST((overall_revenue) AS HUGEINT) IS NULL OR CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((overall_revenue) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) * sign(CAST((overall_revenue) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) + abs(CAST((overall_revenue) AS HUGEINT))) // (2 * abs(CAST((overall_revenue) AS HUGEINT)))) END / 100.0 AS DECIMAL(10,2)) AS pct_of_total,
       CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM t ORDER BY pct_of_total DESC, country
