WITH p AS (SELECT * FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f WHERE quantity IS NOT NULL AND price IS NOT NULL AND sales_amount >= 0),
m AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
             count(*) AS priced_lines, CAST(sum(CAST(quantity AS HUGEINT) * price) AS BIGINT) AS list_value,
             CAST(sum(sales_amount) AS BIGINT) AS booked_revenue FROM p GROUP BY 1, 2)
SELECT order_year, order_month, priced_lines, list_value, booked_revenue, list_value - booked_revenue AS discount,
       CAST(CASE WHEN CAST((list_value) AS HUGEINT) IS NULL OR CAST((100 * CAST((list_value - booked_revenue) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((list_value) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((list_value - booked_revenue) AS HUGEINT)) AS HUGEINT)) * sign(CAST((list_value) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((list_value - booked_revenue) AS HUGEINT)) AS HUGEINT)) + abs(CAST((list_value) AS HUGEINT))) // (2 * abs(CAST((list_value) AS HUGEINT)))) END / 100.0 AS DECIMAL(21,2)) AS discount_pct
FROM m ORDER BY 1, 2
