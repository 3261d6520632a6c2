-- Each surveyed customer's first preference with the first recipe carrying it.
with r as (select s.customer_id, t.tag_property, rank() over (partition by s.customer_id order by t.tag_property asc nulls last) as rk
           from customer_survey s left join recipe_tags t on t.tag_id = s.tag_id),
p as (select customer_id, max(case when rk = 1 then trim(tag_property) end) as pref_1 from r group by customer_id),
f as (select tag, min(recipe_name) as recipe_name from (select recipe_name, trim(unnest(tag_list)) as tag from recipe
      where recipe_name is not null) where tag is not null group by tag)
select p.customer_id, p.pref_1, f.recipe_name from p left join f on f.tag = p.pref_1
