-- Each customer's order keys in date order.
select o_custkey, string_agg(cast(o_orderkey as varchar), ', ' order by o_orderdate nulls first, o_orderkey) as order_keys from orders group by 1
