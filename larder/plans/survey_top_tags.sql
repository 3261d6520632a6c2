-- First three tag properties per surveyed customer.
with r as (select s.customer_id, t.tag_property,
                  rank() over (partition by s.customer_id order by t.tag_property asc nulls last) as rk
           from customer_survey s left join recipe_tags t on t.tag_id = s.tag_id)
select customer_id, max(case when rk = 1 then trim(tag_property) end) as pref_1,
       max(case when rk = 2 then trim(tag_property) end) as pref_2,
       max(case when rk = 3 then trim(tag_property) end) as pref_3
from r group by customer_id
