WITH m AS (
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       monthname(min(order_date)) AS month_name,
       CAST(sum(sales_amount) AS BIGINT) AS total_revenue,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f GROUP BY 1, 2
)
SELECT order_year, order_month, total_revenue, total_orders, total_customers, total_quantity,
       CAST(sum(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_revenue,
       CAST(sum(total_orders) OVER (ORDER BY order_year, order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_orders,
       CAST(sum(total_customers) OVER (ORDER BY order_year, order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_customers,
       CAST(sum(total_quantity) OVER (ORDER BY order_year, order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_quantity
FROM m ORDER BY 1, 2
