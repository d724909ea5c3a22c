WITH c AS (SELECT product_key, first(product_name) AS product_name, first(category) AS category,
                  CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM (SELECT f.*, p.category, p.subcategory, p.product_name, p.cost FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f JOIN dim_products p ON f.product_key = p.product_key) f GROUP BY product_key),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM c)
SELECT category, product_key, product_name, total_revenue, revenue_rank FROM r WHERE revenue_rank <= 5
ORDER BY category NULLS FIRST, revenue_rank, product_key
