WITH c AS (SELECT product_key, first(product_name) AS product_name, first(category) AS category, first(subcategory) AS subcategory,
                  CAST(sum(sales_amount) AS BIGINT) AS total_revenue, count(DISTINCT order_number) AS total_orders
           FROM (SELECT f.*, p.category, p.subcategory, p.product_name, p.cost FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_products p ON f.product_key = p.product_key) f GROUP BY product_key),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS top_rank,
             CAST(dense_rank() OVER (ORDER BY total_revenue ASC NULLS FIRST) AS INTEGER) AS bottom_rank FROM c)
SELECT product_key, product_name, category, subcategory, total_revenue, total_orders, top_rank AS revenue_rank, 'Top 10' AS segment FROM r WHERE top_rank <= 10
UNION ALL
SELECT product_key, product_name, category, subcategory, total_revenue, total_orders, bottom_rank AS revenue_rank, 'Bottom 10' AS segment FROM r WHERE bottom_rank <= 10
ORDER BY segment DESC, revenue_rank, product_key
