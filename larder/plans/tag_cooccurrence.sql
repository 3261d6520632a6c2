-- Recipes holding both tags of each pair.
with s as (select distinct recipe_id, trim(t) as tag from (select recipe_id, unnest(tag_list) as t from recipe)
           where t is not null and trim(t) <> '')
select a.tag as tag_a, b.tag as tag_b, count(*) as recipes
from s a join s b on a.recipe_id = b.recipe_id and a.tag < b.tag group by 1, 2
