-- Recipes and occurrences per trimmed tag.
with el as (select recipe_id, trim(unnest(tag_list)) as tag from recipe)
select tag, count(distinct recipe_id) as recipes, count(*) as occurrences from el
where tag is not null and tag <> '' group by tag
