with sales as (
  select category, product_key, year(order_date)::int as y, coalesce(sum(sales_amount), 0) as r, coalesce(sum(quantity), 0) as q
  from fact_sales join dim_products using (product_key) where order_date is not null and order_date <> date '1900-01-01' group by all),
years as (select category, y, lag(y) over (partition by category order by y) as p from (select distinct category, y from sales)),
pairs as (
  select years.category, years.y, p, coalesce(n.r, 0) as r, coalesce(n.q, 0) as q, coalesce(o.r, 0) as old_r, coalesce(o.q, 0) as old_q
  from years join (select distinct category, product_key from sales) k on years.category is not distinct from k.category
    left join sales n on n.product_key = k.product_key and n.y = years.y
    left join sales o on o.product_key = k.product_key and o.y = p
  where p is not null),
effects as (
  select *, q > 0 and old_q > 0 as stayed,
    case when q > 0 and old_q > 0 then sign((q - old_q) * old_r) * ((200 * abs((q - old_q) * old_r) + old_q) // (2 * old_q)) end as cents
  from pairs)
select category, y as order_year, p as prev_year, sum(r)::bigint as total_revenue, sum(old_r)::bigint as prev_revenue,
  sum(r - old_r)::bigint as revenue_change, coalesce(sum(cents), 0) / 100 as volume_effect,
  coalesce(sum(100 * (r - old_r) - cents) filter (where stayed), 0) / 100 as price_effect,
  coalesce(sum(r) filter (where not stayed), 0)::bigint as added_revenue, coalesce(sum(old_r) filter (where not stayed), 0)::bigint as dropped_revenue
from effects group by all
