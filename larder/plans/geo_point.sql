-- Gazetteer locations parsed to points and written back as WKT.
with p as (
  select city_name, state_abbr, geo_location, case when ok then lon end as lon, case when ok then lat end as lat
  from (select *, coalesce(lon between -180 and 180 and lat between -90 and 90, false) as ok
        from (select *, try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 1), '') as double) as lon,
                        try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 2), '') as double) as lat
              from us_cities))
)
select *, case when lon is not null then printf('POINT(%.6f %.6f)', lon, lat) end as wkt from p
