-- Whether each recipe's raw tag list holds 'vegan' (NULL when unknown).
select recipe_id, case when tag_list is null then null when list_contains(tag_list, 'vegan') then true
  when len(list_filter(tag_list, lambda x: x is null)) > 0 then null else false end as has_tag from recipe
