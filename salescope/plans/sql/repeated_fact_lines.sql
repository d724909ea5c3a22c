SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price, count(*) AS copies
FROM fact_sales GROUP BY ALL HAVING count(*) >= 2
ORDER BY copies DESC, order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
