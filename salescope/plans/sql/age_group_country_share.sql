WITH c AS (SELECT country, CASE WHEN date_diff('year', birthdate, current_date) < 30 THEN 'Young' WHEN date_diff('year', birthdate, current_date) < 55 THEN 'Middle-aged' ELSE 'Senior' END AS age_group, count(DISTINCT customer_key) AS total_customers,
                  CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM (SELECT f.*, c.country, c.first_name, c.last_name, c.birthdate FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_customers c ON f.customer_key = c.customer_key) f GROUP BY 1, 2),
t AS (SELECT *, sum(total_revenue) OVER (PARTITION BY country) AS ctry FROM c)
SELECT country, age_group, total_customers, total_revenue, CAST(CASE WHEN CAST((ctry) AS HUGEINT) IS NULL OR CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((ctry) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) * sign(CAST((ctry) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((total_revenue) AS HUGEINT)) AS HUGEINT)) + abs(CAST((ctry) AS HUGEINT))) // (2 * abs(CAST((ctry) AS HUGEINT)))) END / 100.0 AS DECIMAL(10,2)) AS pct_of_country
FROM t ORDER BY country NULLS FIRST, age_group
