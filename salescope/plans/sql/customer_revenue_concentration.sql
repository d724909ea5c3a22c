with totals as (
  select customer_key, sum(sales_amount)::bigint as total_revenue, greatest(coalesce(sum(sales_amount), 0), 0) as counted
  from fact_sales semi join dim_customers using (customer_key) where order_date is not null group by all),
summed as (
  select *, sum(counted) over (order by counted desc range between unbounded preceding and current row) as upto,
    sum(counted) over (partition by counted) as level, sum(counted) over () as everything from totals)
select customer_key, total_revenue, upto::bigint as cumulative_revenue,
  case when everything > 0 then ((20000 * upto + everything) // (2 * everything)) / 100 end as cumulative_pct,
  case when 100 * (upto - level) < 80 * everything then 'A' when 100 * (upto - level) < 95 * everything then 'B' else 'C' end as revenue_class
from summed
