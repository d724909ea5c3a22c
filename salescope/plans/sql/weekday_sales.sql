WITH w AS (SELECT CAST(dayofweek(order_date) + 1 AS INTEGER) AS weekday_number, dayname(min(order_date)) AS weekday_name,
                  CAST(sum(sales_amount) AS BIGINT) AS total_revenue, count(DISTINCT order_number) AS total_orders
           FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f GROUP BY 1)
SELECT weekday_number, weekday_name, total_revenue, total_orders, CAST(CASE WHEN CAST((total_orders) AS HUGEINT) IS NULL OR CAST((total_revenue) AS HUGEINT) IS NULL OR CAST((total_orders) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((total_revenue) AS HUGEINT)) * sign(CAST((total_orders) AS HUGEINT)) * ((200 * abs(CAST((total_revenue) AS HUGEINT)) + abs(CAST((total_orders) AS HUGEINT))) // (2 * abs(CAST((total_orders) AS HUGEINT)))) END / 100.0 AS DECIMAL(21,2)) AS avg_revenue_per_order FROM w ORDER BY 1
