WITH m AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
                  monthname(min(order_date)) AS month_name, category,
                  CAST(sum(sales_amount) AS BIGINT) AS total_revenue, count(DISTINCT order_number) AS total_orders,
                  count(DISTINCT customer_key) AS total_customers
           FROM (SELECT f.*, p.category, p.subcategory, c.country FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_products p ON f.product_key = p.product_key JOIN dim_customers c ON f.customer_key = c.customer_key) f GROUP BY 1, 2, 4),
r AS (SELECT *, CAST(sum(total_revenue) OVER (PARTITION BY category ORDER BY order_year, order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_revenue,
             CAST(sum(total_revenue) OVER (PARTITION BY category, order_year ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_revenue_yearly
      FROM m)
SELECT order_year, order_month, month_name, category, total_revenue, total_orders, total_customers,
       cumulative_revenue, cumulative_revenue_yearly, CAST(CASE WHEN CAST((cumulative_revenue) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((total_revenue) AS HUGEINT)) * sign(CAST((cumulative_revenue) AS HUGEINT)) * (abs(CAST((total_revenue) AS HUGEINT)) // abs(CAST((cumulative_revenue) AS HUGEINT))) END AS BIGINT) * 100 AS pct_of_cumulative
FROM r ORDER BY order_year, order_month, category NULLS FIRST
