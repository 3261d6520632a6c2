-- Each order's three dearest line prices as columns.
with r as (select l_orderkey, l_extendedprice, row_number() over (partition by l_orderkey
             order by l_extendedprice desc nulls last, l_linenumber asc nulls last) as rn from lineitem)
select l_orderkey, max(case when rn = 1 then l_extendedprice end) as price_1,
       max(case when rn = 2 then l_extendedprice end) as price_2, max(case when rn = 3 then l_extendedprice end) as price_3
from r where rn <= 3 group by l_orderkey
