-- Each order with its customer's first and last order date.
select o_custkey, o_orderkey, min(o_orderdate) over (partition by o_custkey) as first_date, max(o_orderdate) over (partition by o_custkey) as last_date from orders
