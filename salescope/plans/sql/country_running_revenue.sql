WITH m AS (SELECT country, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
                  CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM (SELECT f.*, c.country, c.first_name, c.last_name, c.birthdate FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_customers c ON f.customer_key = c.customer_key) f GROUP BY 1, 2, 3)
SELECT country, order_year, order_month, total_revenue,
       CAST(sum(total_revenue) OVER (PARTITION BY country ORDER BY order_year, order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_revenue,
       CAST(sum(total_revenue) OVER (PARTITION BY country, order_year ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_revenue_yearly
FROM m ORDER BY country NULLS FIRST, order_year, order_month
