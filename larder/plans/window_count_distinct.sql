-- Each order with the number of distinct priorities of its customer.
select o_custkey, o_orderkey, count(distinct o_orderpriority) over (partition by o_custkey) as priorities from orders
