-- The book's number in the column `url`, or null.
nullif(regexp_extract(url, '^https?://[^/]+/subject/([0-9]+)/', 1), '')
