WITH p AS (SELECT product_key, first(product_name) AS product_name, first(category) AS category, first(cost) AS cost,
       CAST(sum(sales_amount) AS BIGINT) AS total_revenue, count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers
FROM (SELECT f.*, p.category, p.subcategory, p.product_name, p.cost FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_products p ON f.product_key = p.product_key) f GROUP BY product_key)
SELECT product_key, product_name, category, cost, total_revenue, total_orders, total_customers, CASE WHEN cost >= 500 THEN 'High Cost' WHEN cost >= 100 THEN 'Mid Cost' ELSE 'Low Cost' END AS Cost_Segmentation, CASE WHEN total_revenue >= 50000 THEN 'High Performer' WHEN total_revenue >= 10000 THEN 'Mid Performer' ELSE 'Low Performer' END AS revenue_segment
FROM p ORDER BY product_key
