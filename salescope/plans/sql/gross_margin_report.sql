with lines as (
  select year(order_date)::int as order_year, category, subcategory, sales_amount,
    case when sales_amount is not null and quantity is not null and cost is not null then sales_amount end as costed,
    quantity * cost * case when sales_amount < 0 then -1 else 1 end as line_cost
  from fact_sales join dim_products using (product_key) where order_date is not null),
sums as (
  select order_year, category, subcategory, sum(sales_amount)::bigint as total_revenue, sum(costed)::bigint as costed_revenue,
    sum(line_cost) filter (where costed is not null)::bigint as total_cost, count(*) - count(costed) as uncosted_lines
  from lines group by all)
select order_year, category, subcategory, total_revenue, costed_revenue, total_cost, costed_revenue - total_cost as gross_margin,
  case when costed_revenue <> 0 then sign((costed_revenue - total_cost) * costed_revenue)
    * ((20000::hugeint * abs(costed_revenue - total_cost) + abs(costed_revenue)) // (2 * abs(costed_revenue))) / 100 end as margin_pct,
  uncosted_lines
from sums
