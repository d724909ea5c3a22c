SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales_amount) AS BIGINT) AS total_revenue,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f GROUP BY 1 ORDER BY 1
