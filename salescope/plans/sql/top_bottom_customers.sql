WITH c AS (SELECT customer_key, first(first_name) AS first_name, first(last_name) AS last_name,
                  CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM (SELECT f.*, c.country, c.first_name, c.last_name, c.birthdate FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_customers c ON f.customer_key = c.customer_key) f GROUP BY customer_key),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS top_rank,
             CAST(dense_rank() OVER (ORDER BY total_revenue ASC NULLS FIRST) AS INTEGER) AS bottom_rank FROM c)
SELECT customer_key, first_name, last_name, total_revenue, top_rank AS revenue_rank, 'Top 10' AS segment FROM r WHERE top_rank <= 10
UNION ALL
SELECT customer_key, first_name, last_name, total_revenue, bottom_rank AS revenue_rank, 'Bottom 10' AS segment FROM r WHERE bottom_rank <= 10
ORDER BY segment DESC, revenue_rank, customer_key
