-- Each recipe tag with every recipe whose trimmed tags hold it.
with held as (select distinct recipe_id, trim(t) as tag from (select recipe_id, unnest(tag_list) as t from recipe)
              where t is not null and trim(t) <> '')
select t.tag_id, t.tag_property, h.recipe_id from recipe_tags t left join held h on h.tag = trim(t.tag_property)
