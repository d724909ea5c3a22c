WITH a AS (SELECT DISTINCT customer_key, date_trunc('month', order_date) AS m FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f WHERE customer_key IS NOT NULL),
c AS (SELECT customer_key, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since, count(*) AS active_customers
      FROM a JOIN c USING (customer_key) GROUP BY 1, 2)
SELECT CAST(g.cohort_month AS DATE) AS cohort_month, months_since, cohort_size, active_customers,
       CAST(CASE WHEN CAST((cohort_size) AS HUGEINT) IS NULL OR CAST((100 * CAST((active_customers) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((cohort_size) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((active_customers) AS HUGEINT)) AS HUGEINT)) * sign(CAST((cohort_size) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((active_customers) AS HUGEINT)) AS HUGEINT)) + abs(CAST((cohort_size) AS HUGEINT))) // (2 * abs(CAST((cohort_size) AS HUGEINT)))) END / 100.0 AS DECIMAL(10,2)) AS retention_pct
FROM g JOIN s USING (cohort_month) ORDER BY 1, 2
