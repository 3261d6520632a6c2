-- Urgent orders of at most 100,000.
select o_orderkey, o_totalprice from orders where o_orderpriority = '1-URGENT' and o_totalprice <= 100000
