with dated as (
  select * from fact_sales semi join dim_customers using (customer_key)
  where order_date <= date '2014-12-31' and order_date <> date '1900-01-01'),
dates(d) as (values (date '2013-12-31'), (date '2014-12-31')),
profiles as (
  select d, customer_key, sum(sales_amount) as spent, count(distinct order_number) as orders,
    datediff('month', min(order_date), max(order_date)) as months, max(order_date) > d - 365 as active
  from dates join dated on order_date <= d group by d, customer_key),
labelled as (
  select d, customer_key, active,
    case when spent >= 5000 then 'High Value' when spent >= 1000 then 'Mid Value' else 'Low Value' end as spend_segment,
    case when months >= 12 and orders >= 10 then 'Champion' when months >= 6 and orders >= 5 then 'Loyal'
      when months >= 6 then 'At Risk' else 'New' end as engagement_segment
  from profiles),
since as (select customer_key, sum(sales_amount) as amount from dated where order_date > date '2013-12-31' group by all),
groups as (
  select spend_segment, engagement_segment, active, count(*) as n, coalesce(sum(amount), 0)::hugeint as total
  from labelled left join since using (customer_key) where d = date '2013-12-31' group by all)
select customer_key, spend_segment, engagement_segment, active, coalesce(n, 0) as group_customers,
  (sign(total) * ((200 * abs(total) + n) // (2 * n)) / 100)::decimal(21, 2) as expected_revenue
from labelled left join groups using (spend_segment, engagement_segment, active) where d = date '2014-12-31'
