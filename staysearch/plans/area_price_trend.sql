-- area_price_trend: the rows the job of the same name returns, over the landed tables.
with lines as (
  select distinct on (row_no) * from listing_rows
),
parsed as (
  select
    row_no, load_no, id as id_text,
    case when regexp_full_match(trim(id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.0*)?')
         then try_cast(regexp_extract(trim(id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^([+-]?[0-9]+)', 1) as bigint) end as pid,
    case when regexp_full_match(trim(latitude, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast(trim(latitude, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) as double) end as lat_raw,
    case when regexp_full_match(trim(longitude, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast(trim(longitude, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) as double) end as lon_raw,
    nullif(trim(listing_url, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') as listing_url,
    case when regexp_full_match(trim(replace(replace(price, '$', ''), ',', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast(trim(replace(replace(price, '$', ''), ',', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) as double) end as price,
    case when trunc(case when regexp_full_match(trim(number_of_reviews, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast(trim(number_of_reviews, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) as double) end) between -2147483648 and 2147483647 then cast(trunc(case when regexp_full_match(trim(number_of_reviews, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast(trim(number_of_reviews, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) as double) end) as integer) end as number_of_reviews,
    case when trunc(case when regexp_full_match(trim(bedrooms, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast(trim(bedrooms, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) as double) end) between -2147483648 and 2147483647 then cast(trunc(case when regexp_full_match(trim(bedrooms, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast(trim(bedrooms, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) as double) end) as integer) end as bedrooms,
    case when trunc(case when regexp_full_match(trim(bathrooms, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast(trim(bathrooms, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) as double) end) between -2147483648 and 2147483647 then cast(trunc(case when regexp_full_match(trim(bathrooms, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast(trim(bathrooms, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) as double) end) as integer) end as bathrooms,
    case when regexp_full_match(trim(review_scores_rating, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast(trim(review_scores_rating, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) as double) end as review_scores_rating,
    lower(nullif(trim(neighbourhood_cleansed, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '')) as neighbourhood_cleansed,
    nullif(trim(neighbourhood_cleansed, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') as neighbourhood_cleansed_original,
    lower(nullif(trim(property_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '')) as property_type,
    nullif(trim(property_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') as property_type_original,
    lower(nullif(trim(host_response_time, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '')) as host_response_time,
    nullif(trim(host_response_time, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') as host_response_time_original,
    nullif(host_id, '') as host_id,
    case when trim(host_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' then host_id end as host_key,
    case when trim(host_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' then host_name end as host_name,
    case when lower(host_is_superhost) in ('t', 'true') then 1 else 0 end as host_is_superhost,
    case when regexp_full_match(host_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         then cast(try_strptime(host_since, '%Y-%m-%d') as date) end as host_since
  from lines
),
classified as (
  select *,
    case when lat_raw is not null and lon_raw is not null then lat_raw end as latitude,
    case when lat_raw is not null and lon_raw is not null then lon_raw end as longitude,
    case
      when id_text is null or trim(id_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' then 'missing_id'
      when pid is null then 'bad_id'
      when lat_raw is not null and lon_raw is not null and (abs(lat_raw) > 90 or abs(lon_raw) > 180) then 'bad_geo'
    end as reason
  from parsed
),
files as (
  select load_no, lag(load_no) over (order by load_no) as load_before from (select distinct load_no from listing_rows)
),
states as (
  select f.load_no as after_file, c.* from files f join classified c on c.load_no <= f.load_no where c.reason is null
  qualify row_number() over (partition by f.load_no, c.pid order by c.load_no desc, c.row_no desc) = 1
),
areas as (
  select after_file, neighbourhood_cleansed, count(*) as listings, count(price) as priced, median(price) as median_price
  from states where neighbourhood_cleansed is not null group by all
)
select a.after_file as load_no, a.neighbourhood_cleansed, a.listings, a.priced, a.median_price, b.median_price as previous_median
from areas a join files f on f.load_no = a.after_file
left join areas b on b.after_file = f.load_before and b.neighbourhood_cleansed = a.neighbourhood_cleansed
