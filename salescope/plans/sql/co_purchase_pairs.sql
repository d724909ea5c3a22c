WITH d AS (SELECT DISTINCT order_number, product_key FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f WHERE product_key IS NOT NULL)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
FROM d a JOIN d b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY 1, 2 HAVING count(*) >= 5 ORDER BY 3 DESC, 1, 2
