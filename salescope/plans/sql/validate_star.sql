SELECT * FROM (
SELECT 'customer_key_null' AS "check", count(*) FILTER (WHERE customer_key IS NULL) AS failing_rows FROM dim_customers
UNION ALL SELECT 'customer_key_repeated', count(*) FROM dim_customers WHERE customer_key IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'product_key_null', count(*) FILTER (WHERE product_key IS NULL) FROM dim_products
UNION ALL SELECT 'product_key_repeated', count(*) FROM dim_products WHERE product_key IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'fact_order_date_null', count(*) FILTER (WHERE order_date IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_customer_key_null', count(*) FILTER (WHERE customer_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_product_key_null', count(*) FILTER (WHERE product_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_customer_orphan', count(*) FROM fact_sales f WHERE customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
UNION ALL SELECT 'fact_product_orphan', count(*) FROM fact_sales f WHERE product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
) ORDER BY 1
