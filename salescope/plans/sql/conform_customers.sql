with trimmed as (
  select customer_key, customer_id, nullif(trim(first_name), '') as first_name, nullif(trim(last_name), '') as last_name,
    case when lower(trim(country)) = 'usa' then 'United States' else nullif(trim(country), '') end as country,
    nullif(trim(city), '') as city, nullif(trim(gender), '') as gender,
    case when birthdate = date '1900-01-01' or birthdate > create_date then null else birthdate end as birthdate, create_date
  from dim_customers),
usual as (
  select lower(country) as any_case, country as spelling from trimmed where country is not null group by lower(country), country
  qualify row_number() over (partition by lower(country) order by count(*) desc, country) = 1),
cleaned as (select trimmed.* replace (spelling as country) from trimmed left join usual on lower(country) = any_case),
people as (
  select min(customer_key) as kept, customer_id,
    min_by(first_name, customer_key) filter (where first_name is not null) as first_name,
    min_by(last_name, customer_key) filter (where last_name is not null) as last_name,
    min_by(country, customer_key) filter (where country is not null) as country,
    min_by(city, customer_key) filter (where city is not null) as city,
    min_by(gender, customer_key) filter (where gender is not null) as gender,
    min_by(birthdate, customer_key) filter (where birthdate is not null) as birthdate,
    min_by(create_date, customer_key) filter (where create_date is not null) as create_date,
    list(customer_key order by customer_key) as merged_keys
  from cleaned group by customer_id, lower(cleaned.first_name), lower(cleaned.last_name)),
spent as (
  select kept, sum(sales_amount)::bigint as total_revenue
  from (select kept, unnest(merged_keys) as customer_key from people) join fact_sales using (customer_key) group by all)
select kept as customer_key, people.* exclude (kept), total_revenue from people left join spent using (kept)
