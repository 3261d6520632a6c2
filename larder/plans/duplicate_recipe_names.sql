-- Recipe names shared by several recipes, ignoring case and outer spaces.
select lower(trim(recipe_name)) as name_key, count(*) as recipes, count(distinct recipe_name) as variants,
       min(recipe_id) as first_recipe_id
from recipe where recipe_name is not null group by 1 having count(*) >= 2
