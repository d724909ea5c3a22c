WITH m AS (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM (SELECT f.*, p.category, p.subcategory, p.product_name, p.cost FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_products p ON f.product_key = p.product_key) f GROUP BY 1, 2, 3)
SELECT order_year, order_month, total_revenue, category,
       CAST(sum(total_revenue) OVER (PARTITION BY category ORDER BY order_year, order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_revenue
FROM m ORDER BY order_year, order_month, category NULLS FIRST
