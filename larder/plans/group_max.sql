-- Latest order date per customer.
select o_custkey, max(cast(o_orderdate as date)) as latest from orders group by 1
