-- Urgent orders, lines and value per normalised segment and order year.
select trim(upper(c.c_mktsegment)) as segment, cast(year(o.o_orderdate) as integer) as year,
       count(distinct o.o_orderkey) as orders, count(*) as lines,
       cast(sum(cast(l.l_extendedprice as decimal(10,2))) as decimal(20,2)) as total_price
from orders o join customer c on o.o_custkey = c.c_custkey
join lineitem l on l.l_orderkey = o.o_orderkey
where lower(o.o_orderpriority) = '1-urgent'
group by 1, 2
