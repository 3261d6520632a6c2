-- Each order with its customer's dearest order key.
select o_custkey, o_orderkey, max(case when rn = 1 then o_orderkey end) over (partition by o_custkey) as top_order
from (select *, row_number() over (partition by o_custkey order by o_totalprice desc nulls last, o_orderkey) as rn from orders)
