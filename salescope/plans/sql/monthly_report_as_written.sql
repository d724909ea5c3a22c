WITH m AS (
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       monthname(min(order_date)) AS month_name,
       CAST(sum(sales_amount) AS BIGINT) AS total_revenue,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f GROUP BY 1, 2
),
l AS (SELECT *, lag(total_revenue) OVER (ORDER BY order_year, order_month) AS prev_month_revenue,
             CAST(CASE WHEN CAST((count(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT)) * sign(CAST((count(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT)) * (abs(CAST((sum(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT)) // abs(CAST((count(total_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS HUGEINT))) END AS BIGINT) AS rolling_avg_3month FROM m)
SELECT order_year, order_month, month_name, total_revenue, total_orders, total_customers, prev_month_revenue,
       total_revenue - prev_month_revenue AS mom_change, CAST(CASE WHEN CAST((prev_month_revenue) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((total_revenue - prev_month_revenue) AS HUGEINT)) * sign(CAST((prev_month_revenue) AS HUGEINT)) * (abs(CAST((total_revenue - prev_month_revenue) AS HUGEINT)) // abs(CAST((prev_month_revenue) AS HUGEINT))) END AS BIGINT) * 100 AS mom_pct_change, rolling_avg_3month
FROM l ORDER BY 1, 2
