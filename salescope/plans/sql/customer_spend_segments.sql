WITH c AS (SELECT f.customer_key, first(d.first_name) AS first_name, first(d.last_name) AS last_name,
                  CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
           FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f LEFT JOIN dim_customers d ON f.customer_key = d.customer_key GROUP BY f.customer_key)
SELECT customer_key, first_name, last_name, total_revenue, CASE WHEN total_revenue >= 5000 THEN 'High Spender' WHEN total_revenue >= 1000 THEN 'Mid Spender' ELSE 'Low Spender' END AS spend_segment
FROM c ORDER BY spend_segment, customer_key NULLS FIRST
