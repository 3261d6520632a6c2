-- Ranks 1 to 3 of each order's dearest lines aligned by a three-way self-join.
with r as (select l_orderkey, l_extendedprice, row_number() over (partition by l_orderkey
             order by l_extendedprice desc nulls last, l_linenumber asc nulls last) as rn from lineitem)
select a.l_orderkey, a.l_extendedprice as price_1, b.l_extendedprice as price_2, c.l_extendedprice as price_3
from r a join r b on a.l_orderkey = b.l_orderkey and b.rn = 2 join r c on a.l_orderkey = c.l_orderkey and c.rn = 3
where a.rn = 1
