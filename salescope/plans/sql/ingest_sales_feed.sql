SELECT nullif(trim(order_number), '') AS order_number, CAST(nullif(trim(product_key), '') AS BIGINT) AS product_key,
       CAST(nullif(trim(customer_key), '') AS BIGINT) AS customer_key, CAST(try_strptime(nullif(trim(order_date), ''), '%Y-%m-%d') AS DATE) AS order_date,
       CAST(try_strptime(nullif(trim(shipping_date), ''), '%Y-%m-%d') AS DATE) AS shipping_date, CAST(try_strptime(nullif(trim(due_date), ''), '%Y-%m-%d') AS DATE) AS due_date,
       CAST(nullif(trim(sales_amount), '') AS BIGINT) AS sales_amount, CAST(nullif(trim(quantity), '') AS BIGINT) AS quantity, CAST(nullif(trim(price), '') AS BIGINT) AS price,
       feed_id, CAST(arrived_at AS TIMESTAMP) AS arrived_at
FROM (SELECT * FROM sales_feed QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY feed_id) = 1) d
WHERE nullif(trim(order_number), '') IS NOT NULL AND (regexp_full_match(nullif(trim(product_key), ''), '[0-9]+') AND try_cast(nullif(trim(product_key), '') AS BIGINT) IS NOT NULL) AND (regexp_full_match(nullif(trim(customer_key), ''), '[0-9]+') AND try_cast(nullif(trim(customer_key), '') AS BIGINT) IS NOT NULL)
  AND (regexp_full_match(nullif(trim(quantity), ''), '[0-9]+') AND try_cast(nullif(trim(quantity), '') AS BIGINT) IS NOT NULL) AND CAST(nullif(trim(quantity), '') AS BIGINT) >= 1 AND (regexp_full_match(nullif(trim(sales_amount), ''), '-?[0-9]+') AND try_cast(nullif(trim(sales_amount), '') AS BIGINT) IS NOT NULL)
  AND (nullif(trim(price), '') IS NULL OR (regexp_full_match(nullif(trim(price), ''), '-?[0-9]+') AND try_cast(nullif(trim(price), '') AS BIGINT) IS NOT NULL)) AND (regexp_full_match(nullif(trim(order_date), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(nullif(trim(order_date), ''), '%Y-%m-%d') IS NOT NULL)
  AND (nullif(trim(shipping_date), '') IS NULL OR (regexp_full_match(nullif(trim(shipping_date), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(nullif(trim(shipping_date), ''), '%Y-%m-%d') IS NOT NULL)) AND (nullif(trim(due_date), '') IS NULL OR (regexp_full_match(nullif(trim(due_date), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(nullif(trim(due_date), ''), '%Y-%m-%d') IS NOT NULL))
ORDER BY feed_id
