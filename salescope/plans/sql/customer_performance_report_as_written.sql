WITH c AS (SELECT customer_key, first(first_name) AS first_name, first(last_name) AS last_name, first(country) AS country,
                  CAST(sum(sales_amount) AS BIGINT) AS total_revenue, count(DISTINCT order_number) AS total_orders,
                  count(DISTINCT product_key) AS total_products
           FROM (SELECT f.*, c.first_name, c.last_name, c.country FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f
                 JOIN dim_customers c ON f.customer_key = c.customer_key
                 JOIN dim_products p ON f.product_key = p.product_key) x
           GROUP BY customer_key),
a AS (SELECT CAST(CASE WHEN CAST((n) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((s) AS HUGEINT)) * sign(CAST((n) AS HUGEINT)) * (abs(CAST((s) AS HUGEINT)) // abs(CAST((n) AS HUGEINT))) END AS BIGINT) AS avg_revenue FROM (SELECT sum(total_revenue) AS s, count(total_revenue) AS n FROM c)),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM c)
SELECT customer_key, first_name, last_name, country, total_revenue, total_orders, total_products,
       CAST(CASE WHEN CAST((total_orders) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((total_revenue) AS HUGEINT)) * sign(CAST((total_orders) AS HUGEINT)) * (abs(CAST((total_revenue) AS HUGEINT)) // abs(CAST((total_orders) AS HUGEINT))) END AS BIGINT) AS avg_order_value, revenue_rank, avg_revenue, CASE WHEN total_revenue > avg_revenue THEN 'Above Average' WHEN total_revenue < avg_revenue THEN 'Below Average' ELSE 'Average' END AS performance,
       CASE WHEN revenue_rank <= 10 THEN 'VIP' WHEN total_orders <= 3 THEN 'New' ELSE 'Regural' END AS customer_segment
FROM r, a ORDER BY customer_key
