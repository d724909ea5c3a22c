WITH y AS (SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
                  count(*) FILTER (WHERE sales_amount < 0) AS return_lines,
                  CAST(coalesce(sum(-sales_amount) FILTER (WHERE sales_amount < 0), 0) AS BIGINT) AS returned_value,
                  CAST(coalesce(sum(sales_amount) FILTER (WHERE sales_amount > 0), 0) AS BIGINT) AS gross_sales
           FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f GROUP BY 1, 2 HAVING count(*) FILTER (WHERE sales_amount < 0) > 0)
SELECT y.product_key, p.product_name, order_year, return_lines, returned_value, gross_sales,
       CAST(CASE WHEN CAST((gross_sales) AS HUGEINT) IS NULL OR CAST((100 * CAST((returned_value) AS HUGEINT)) AS HUGEINT) IS NULL OR CAST((gross_sales) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((100 * CAST((returned_value) AS HUGEINT)) AS HUGEINT)) * sign(CAST((gross_sales) AS HUGEINT)) * ((200 * abs(CAST((100 * CAST((returned_value) AS HUGEINT)) AS HUGEINT)) + abs(CAST((gross_sales) AS HUGEINT))) // (2 * abs(CAST((gross_sales) AS HUGEINT)))) END / 100.0 AS DECIMAL(21,2)) AS return_pct
FROM y JOIN dim_products p ON y.product_key = p.product_key ORDER BY 1, 3
