-- Customers choosing each tag, all and active.
select t.tag_id, t.tag_property, count(distinct s.customer_id) as all_customers,
       count(distinct case when s.is_active then s.customer_id end) as active_customers
from recipe_tags t left join customer_survey s on s.tag_id = t.tag_id group by 1, 2
