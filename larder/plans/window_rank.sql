-- Rank of each order by price within its customer.
select o_custkey, o_orderkey, cast(rank() over (partition by o_custkey order by o_totalprice desc nulls last) as integer) as rank from orders
