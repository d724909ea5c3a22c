WITH a AS (SELECT DISTINCT customer_key, date_trunc('month', order_date) AS m FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f WHERE customer_key IS NOT NULL),
l AS (SELECT *, lag(m) OVER (PARTITION BY customer_key ORDER BY m) AS p FROM a),
g AS (SELECT CAST(year(m) AS INTEGER) AS order_year, CAST(month(m) AS INTEGER) AS order_month, count(*) AS active_customers,
             count(*) FILTER (WHERE p IS NOT NULL AND date_diff('month', p, m) >= 6) AS reactivated_customers FROM l GROUP BY 1, 2)
SELECT order_year, order_month, active_customers, reactivated_customers,
       CAST(CASE WHEN CAST((active_customers) AS HUGEINT) IS NULL OR CAST((100 * CAST((reactivated_customers) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((active_customers) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((reactivated_customers) AS HUGEINT)) AS HUGEINT)) * sign(CAST((active_customers) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((reactivated_customers) AS HUGEINT)) AS HUGEINT)) + abs(CAST((active_customers) AS HUGEINT))) // (2 * abs(CAST((active_customers) AS HUGEINT)))) END / 100.0 AS DECIMAL(10,2)) AS reactivated_pct
FROM g ORDER BY 1, 2
