-- Sorted distinct active tags per known customer.
with a as (select distinct s.customer_id, trim(t.tag_property) as tag from customer_survey s
           join recipe_tags t on t.tag_id = s.tag_id
           where s.is_active and s.customer_id in (select customer_id from customer_data)
             and trim(t.tag_property) <> '')
select customer_id, list(tag order by tag) as tags, cast(count(*) as integer) as n_tags from a group by customer_id
