WITH m AS (
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       monthname(min(order_date)) AS month_name,
       CAST(sum(sales_amount) AS BIGINT) AS total_revenue,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f GROUP BY 1, 2
)
SELECT order_year, order_month, total_revenue, CAST(CASE WHEN CAST((count(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT) IS NULL OR CAST((sum(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT) IS NULL OR CAST((count(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT)) * sign(CAST((count(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT)) * ((200 * abs(CAST((sum(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT)) + abs(CAST((count(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT))) // (2 * abs(CAST((count(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT)))) END / 100.0 AS DECIMAL(21,2)) AS rolling_avg_3month FROM m ORDER BY 1, 2
