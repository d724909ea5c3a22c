WITH c AS (SELECT f.customer_key, first(d.country) AS country, max(f.order_date) AS last_order
           FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_customers d ON f.customer_key = d.customer_key GROUP BY 1),
g AS (SELECT country, count(*) AS customers,
             CAST(count(*) FILTER (WHERE date_diff('month', last_order, current_date) >= 12) AS BIGINT) AS lapsed_customers
      FROM c GROUP BY 1)
SELECT country, customers, lapsed_customers, CAST(CASE WHEN CAST((customers) AS HUGEINT) IS NULL OR CAST((100 * CAST((lapsed_customers) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((customers) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((lapsed_customers) AS HUGEINT)) AS HUGEINT)) * sign(CAST((customers) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((lapsed_customers) AS HUGEINT)) AS HUGEINT)) + abs(CAST((customers) AS HUGEINT))) // (2 * abs(CAST((customers) AS HUGEINT)))) END / 100.0 AS DECIMAL(10,2)) AS lapsed_pct
FROM g ORDER BY country NULLS FIRST
