-- Merged, trimmed, ordered tag list per recipe name.
with el as (select recipe_name, unnest(tag_list) as raw from recipe)
select recipe_name, list(trim(raw) order by raw) as tags from el where raw is not null group by recipe_name
