with dated as (select * replace (nullif(order_date, date '1900-01-01') as order_date) from fact_sales)
select distinct order_number, product_key, customer_key, order_date,
  case when shipping_date < order_date then null else shipping_date end as shipping_date, due_date,
  coalesce(sales_amount, quantity * price) as sales_amount,
  coalesce(quantity, case when price > 0 and sales_amount <> 0 and abs(sales_amount) % price = 0 then abs(sales_amount) // price end) as quantity,
  coalesce(price, case when quantity > 0 and sales_amount <> 0 and abs(sales_amount) % quantity = 0 then abs(sales_amount) // quantity end) as price
from dated
