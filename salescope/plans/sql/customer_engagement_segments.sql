WITH c AS (SELECT customer_key, first(first_name) AS first_name, first(last_name) AS last_name, first(country) AS country,
       first(birthdate) AS birthdate, CAST(sum(sales_amount) AS BIGINT) AS total_revenue, count(DISTINCT order_number) AS total_orders,
       CAST(date_diff('month', min(order_date), max(order_date)) AS INTEGER) AS lifespan_months
FROM (SELECT f.*, c.country, c.first_name, c.last_name, c.birthdate FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_customers c ON f.customer_key = c.customer_key) f GROUP BY customer_key)
SELECT customer_key, first_name, last_name, country, total_orders, lifespan_months, CASE WHEN lifespan_months >= 12 AND total_orders >= 10 THEN 'Champion' WHEN lifespan_months >= 6 AND total_orders >= 5 THEN 'Loyal' WHEN lifespan_months >= 6 THEN 'At Risk' ELSE 'New' END AS engagement_segment
FROM c ORDER BY total_orders DESC, customer_key
