WITH o AS (SELECT order_number, min(order_date) AS d, count(*) AS lines, count(DISTINCT product_key) AS products
           FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f GROUP BY 1),
m AS (SELECT CAST(year(d) AS INTEGER) AS order_year, CAST(month(d) AS INTEGER) AS order_month, count(*) AS orders,
             sum(lines) AS lines, sum(products) AS products FROM o GROUP BY 1, 2)
SELECT order_year, order_month, orders, CAST(CASE WHEN CAST((orders) AS HUGEINT) IS NULL OR CAST((lines) AS HUGEINT) IS NULL OR CAST((orders) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((lines) AS HUGEINT)) * sign(CAST((orders) AS HUGEINT)) * ((200 * abs(CAST((lines) AS HUGEINT)) + abs(CAST((orders) AS HUGEINT))) // (2 * abs(CAST((orders) AS HUGEINT)))) END / 100.0 AS DECIMAL(21,2)) AS avg_lines_per_order,
       CAST(CASE WHEN CAST((orders) AS HUGEINT) IS NULL OR CAST((products) AS HUGEINT) IS NULL OR CAST((orders) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((products) AS HUGEINT)) * sign(CAST((orders) AS HUGEINT)) * ((200 * abs(CAST((products) AS HUGEINT)) + abs(CAST((orders) AS HUGEINT))) // (2 * abs(CAST((orders) AS HUGEINT)))) END / 100.0 AS DECIMAL(21,2)) AS avg_products_per_order
FROM m ORDER BY 1, 2
