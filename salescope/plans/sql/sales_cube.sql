with lines as (
  select year(order_date)::int as order_year, month(order_date)::int as order_month, category, subcategory, country, sales_amount, quantity, order_number, customer_key
  from fact_sales join dim_products using (product_key) join dim_customers using (customer_key) where order_date is not null),
levels as (
  select * from (values ('all'), ('year'), ('month')) a(period_level), (values ('all'), ('category'), ('subcategory')) b(product_level),
    (values ('all'), ('country')) c(country_level))
select period_level, product_level, country_level,
  case when period_level <> 'all' then order_year end as order_year, case when period_level = 'month' then order_month end as order_month,
  case when product_level <> 'all' then category end as category, case when product_level = 'subcategory' then subcategory end as subcategory,
  case when country_level = 'country' then country end as country, sum(sales_amount)::bigint as total_revenue, sum(quantity)::bigint as total_quantity,
  count(distinct order_number) as total_orders, count(distinct customer_key) as total_customers
from levels, lines group by 1, 2, 3, 4, 5, 6, 7, 8
