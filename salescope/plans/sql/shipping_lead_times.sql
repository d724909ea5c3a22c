SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS lines, count(shipping_date) AS shipped_lines,
       CAST(CASE WHEN CAST((count(shipping_date)) AS HUGEINT) IS NULL OR CAST((sum(date_diff('day', order_date, shipping_date))) AS HUGEINT) IS NULL OR CAST((count(shipping_date)) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(date_diff('day', order_date, shipping_date))) AS HUGEINT)) * sign(CAST((count(shipping_date)) AS HUGEINT)) * ((200 * abs(CAST((sum(date_diff('day', order_date, shipping_date))) AS HUGEINT)) + abs(CAST((count(shipping_date)) AS HUGEINT))) // (2 * abs(CAST((count(shipping_date)) AS HUGEINT)))) END / 100.0 AS DECIMAL(21,2)) AS avg_days_to_ship,
       count(*) FILTER (WHERE due_date IS NOT NULL AND shipping_date > due_date) AS late_lines,
       count(*) FILTER (WHERE shipping_date < order_date) AS ship_before_order_lines
FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f GROUP BY 1, 2 ORDER BY 1, 2
