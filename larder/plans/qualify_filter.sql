-- Each customer's latest order.
select o_custkey, o_orderkey, o_orderdate from (select *, row_number() over (partition by o_custkey
  order by o_orderdate desc nulls last, o_orderkey) as rn from orders) where rn = 1
