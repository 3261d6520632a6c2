-- One row per tag-list element.
select recipe_id, unnest(tag_list) as value from recipe
