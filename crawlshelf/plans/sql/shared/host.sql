-- The host of the column `url`.
lower(regexp_extract(url, '://([^/:?#]*)', 1))
