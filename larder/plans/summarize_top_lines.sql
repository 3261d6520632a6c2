-- Latest date, order keys and total of each customer's three dearest urgent lines.
with lines as (select c.c_custkey as customer_key, o.o_orderkey as order_key, cast(o.o_orderdate as date) as order_date,
         l.l_partkey as part_key, cast(round(l.l_quantity) as bigint) as quantity, cast(l.l_extendedprice as decimal(10,2)) as price
  from customer c join orders o on o.o_custkey = c.c_custkey join lineitem l on l.l_orderkey = o.o_orderkey
  where lower(o.o_orderpriority) = '1-urgent'),
r as (select *, row_number() over (partition by customer_key order by price desc nulls last, order_key, part_key, quantity) as rn from lines)
select customer_key, max(order_date) as last_order_date, string_agg(cast(order_key as varchar), ', ' order by rn) as order_numbers,
       cast(sum(price) as decimal(20,2)) as total_spent from r where rn <= 3 group by customer_key
