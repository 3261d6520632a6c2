-- Every gazetteer row with the Chicago hub row attached.
with tgaz as (
  select trim(array_to_string(list_transform(string_split(lower(city_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) as city, trim(upper(state_abbr)) as state, geo_location, case when ok then lon end as lon, case when ok then lat end as lat
  from (select *, coalesce(lon between -180 and 180 and lat between -90 and 90, false) as ok
        from (select *, try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 1), '') as double) as lon,
                        try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 2), '') as double) as lat
              from us_cities))
), hub as (select lon as hub_lon, lat as hub_lat from tgaz where city = 'Chicago' and state = 'IL')
select g.city, g.state, g.geo_location, hub.hub_lon, hub.hub_lat from tgaz g cross join hub
