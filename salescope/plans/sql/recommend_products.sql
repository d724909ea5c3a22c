with dated as (select distinct order_number, product_key from fact_sales where order_date is not null and product_key is not null),
orders as (select product_key, count(*) as n from dated group by all),
together as (
  select a.product_key as p, b.product_key as q, count(*) as n from dated a join dated b using (order_number)
  where a.product_key <> b.product_key group by all having count(*) >= 5),
bought as (
  select distinct customer_key, product_key from fact_sales
  where order_date is not null and product_key is not null and customer_key is not null),
sums as (select customer_key, q as product_key, sum(together.n) as s from bought join together on p = product_key group by all),
scored as (
  select customer_key, product_key, product_name, (2000000 * s::hugeint + n) // (2 * n) as millionths
  from sums join orders using (product_key) join dim_products using (product_key) anti join bought using (customer_key, product_key)),
ranked as (select *, row_number() over (partition by customer_key order by millionths desc, product_key) as place from scored where millionths > 0)
select customer_key, place::int as recommendation_rank, product_key, product_name, millionths / 1000000 as score from ranked where place <= 5
