with dated as (select *, date_trunc('month', order_date)::date as m from outlet_sales where order_date is not null and product_key is not null),
counted as (select product_key, m, price, count(*) as n from dated where price is not null group by all),
usual as (select product_key, m, price from counted qualify row_number() over (partition by product_key, m order by n desc, price desc) = 1),
changes as (select product_key, m, price as new_price, lag(price) over (partition by product_key order by m) as old_price from usual),
sold as (
  select c.product_key, c.m, c.old_price, c.new_price,
    coalesce(sum(quantity) filter (where d.m < c.m), 0)::bigint as b, coalesce(sum(quantity) filter (where d.m >= c.m), 0)::bigint as a
  from changes c left join dated d on d.product_key = c.product_key and d.m >= c.m - interval 3 month and d.m < c.m + interval 3 month
  where c.old_price <> c.new_price group by all)
select product_key, m as change_month, old_price, new_price, b as quantity_before, a as quantity_after,
  case when b <> 0 then sign((a - b) * b) * ((20000 * abs(a - b) + abs(b)) // (2 * abs(b))) / 100 end as quantity_pct_change
from sold
