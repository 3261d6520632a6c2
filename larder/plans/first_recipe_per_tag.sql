-- Alphabetically first recipe name carrying each trimmed tag.
with el as (select recipe_name, trim(unnest(tag_list)) as tag from recipe where recipe_name is not null)
select tag, min(recipe_name) as recipe_name from el where tag is not null group by tag
