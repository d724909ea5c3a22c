WITH c AS (SELECT customer_key, first(country) AS country, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
                  count(DISTINCT order_number) AS total_orders, CAST(sum(sales_amount) AS BIGINT) AS total_revenue,
                  CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT product_key) AS total_products
           FROM (SELECT f.*, c.country, c.first_name, c.last_name, c.birthdate FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_customers c ON f.customer_key = c.customer_key) f GROUP BY customer_key)
SELECT customer_key, country, first_order_date, last_order_date,
       CAST(date_diff('month', first_order_date, last_order_date) AS INTEGER) AS lifespan_months,
       CAST(date_diff('month', last_order_date, current_date) AS INTEGER) AS recency_months,
       total_orders, total_revenue, total_quantity, total_products, CAST(CASE WHEN CAST((total_orders) AS HUGEINT) IS NULL OR CAST((total_revenue) AS HUGEINT) IS NULL OR CAST((total_orders) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((total_revenue) AS HUGEINT)) * sign(CAST((total_orders) AS HUGEINT)) * ((200 * abs(CAST((total_revenue) AS HUGEINT)) + abs(CAST((total_orders) AS HUGEINT))) // (2 * abs(CAST((total_orders) AS HUGEINT)))) END / 100.0 AS DECIMAL(21,2)) AS avg_order_value
FROM c ORDER BY customer_key
