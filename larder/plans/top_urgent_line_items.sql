-- Three dearest urgent lines of automobile customers, latest 100 customers.
with lines as (
  select c.c_custkey as customer_key, o.o_orderkey as order_key, cast(o.o_orderdate as date) as order_date,
         l.l_partkey as part_key, cast(round(l.l_quantity) as bigint) as quantity,
         cast(l.l_extendedprice as decimal(10,2)) as price
  from customer c join orders o on o.o_custkey = c.c_custkey
  join lineitem l on l.l_orderkey = o.o_orderkey
  where lower(c.c_mktsegment) = 'automobile' and lower(o.o_orderpriority) = '1-urgent'
), ranked as (
  select *, row_number() over (partition by customer_key
           order by price desc nulls last, order_key, part_key, quantity) as rn
  from lines
), kept as (select * from ranked where rn <= 3)
select customer_key, max(order_date) as last_order_date,
       string_agg(cast(order_key as varchar), ', ' order by rn) as order_numbers,
       cast(sum(price) as decimal(20,2)) as total_spent,
       max(case when rn = 1 then part_key end) as part_1_key,
       max(case when rn = 1 then quantity end) as part_1_quantity,
       max(case when rn = 1 then price end) as part_1_price,
       max(case when rn = 2 then part_key end) as part_2_key,
       max(case when rn = 2 then quantity end) as part_2_quantity,
       max(case when rn = 2 then price end) as part_2_price,
       max(case when rn = 3 then part_key end) as part_3_key,
       max(case when rn = 3 then quantity end) as part_3_quantity,
       max(case when rn = 3 then price end) as part_3_price
from kept group by customer_key having count(*) = 3
order by last_order_date desc, customer_key limit 100
