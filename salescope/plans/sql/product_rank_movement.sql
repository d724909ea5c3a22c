WITH y AS (SELECT product_key, first(product_name) AS product_name, CAST(year(order_date) AS INTEGER) AS order_year,
                  CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM (SELECT f.*, p.category, p.subcategory, p.product_name, p.cost FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_products p ON f.product_key = p.product_key) f GROUP BY product_key, 3),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY order_year ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM y)
SELECT a.product_key, a.product_name, a.order_year, a.total_revenue, a.revenue_rank, b.revenue_rank AS prev_year_rank,
       CAST(b.revenue_rank - a.revenue_rank AS INTEGER) AS rank_change
FROM r a LEFT JOIN r b ON a.product_key = b.product_key AND b.order_year = a.order_year - 1
ORDER BY a.order_year, a.revenue_rank, a.product_key
