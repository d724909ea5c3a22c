WITH l AS (SELECT f.customer_key, p.category, f.order_date FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f
           JOIN dim_products p ON f.product_key = p.product_key
           JOIN dim_customers c ON f.customer_key = c.customer_key),
s AS (SELECT customer_key, min(order_date) AS d0 FROM l GROUP BY 1),
fc AS (SELECT DISTINCT l.customer_key, l.category FROM l JOIN s USING (customer_key) WHERE l.order_date = s.d0),
lc AS (SELECT DISTINCT l.customer_key, l.category FROM l JOIN s USING (customer_key) WHERE l.order_date > s.d0),
st AS (SELECT category, count(*) AS first_customers FROM fc GROUP BY 1),
pr AS (SELECT fc.category AS first_category, lc.category AS later_category, count(*) AS customers
       FROM fc JOIN lc ON fc.customer_key = lc.customer_key GROUP BY 1, 2)
SELECT first_category, later_category, customers, st.first_customers,
       CAST(CASE WHEN CAST((st.first_customers) AS HUGEINT) IS NULL OR CAST((100 * CAST((customers) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((st.first_customers) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((customers) AS HUGEINT)) AS HUGEINT)) * sign(CAST((st.first_customers) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((customers) AS HUGEINT)) AS HUGEINT)) + abs(CAST((st.first_customers) AS HUGEINT))) // (2 * abs(CAST((st.first_customers) AS HUGEINT)))) END / 100.0 AS DECIMAL(10,2)) AS pct_of_first
FROM pr JOIN st ON pr.first_category IS NOT DISTINCT FROM st.category
ORDER BY first_category NULLS FIRST, customers DESC, later_category NULLS FIRST
