with dated as (select * from fact_sales semi join dim_customers using (customer_key) where order_date <= date '2014-12-31'),
dates(d) as (values (date '2013-12-31'), (date '2014-12-31')),
profiles as (
  select d, customer_key, coalesce(sum(sales_amount), 0) as spent, count(distinct order_number) as orders,
    datediff('month', min(order_date), max(order_date)) as months
  from dates join dated on order_date <= d group by all),
labelled as (
  select d, customer_key, case
    when spent >= 5000 and months >= 12 and orders >= 10 then 'Star'
    when spent >= 1000 and spent < 5000 and months >= 6 and (orders >= 5 or months >= 12 and orders >= 10) then 'Growth'
    when spent >= 5000 and months >= 6 and orders < 5 then 'Retention'
    else 'Others' end as category
  from profiles),
spent_between as (select customer_key, sum(sales_amount) as amount from dated where order_date > date '2013-12-31' group by all),
moves as (
  select f.category as from_category, t.category as to_category, count(*) as customers, sum(amount)::bigint as revenue_between
  from (from labelled where d = date '2014-12-31') t left join (from labelled where d = date '2013-12-31') f using (customer_key)
    left join spent_between using (customer_key) group by all),
shares as (select *, sum(customers) over (partition by from_category) as everyone from moves)
select from_category, to_category, customers, ((20000 * customers + everyone) // (2 * everyone)) / 100 as pct_of_from, revenue_between from shares
