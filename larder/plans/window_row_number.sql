-- Sequence number of each order within its customer.
select o_custkey, o_orderkey, cast(row_number() over (partition by o_custkey order by o_orderdate asc nulls last, o_orderkey) as integer) as seq from orders
