-- The canonical form of the column `url`.
CASE
    WHEN contains(regexp_extract(url, '^[^?#]*'), '://')
    THEN lower(regexp_extract(url, '^[^?#]*?://[^/?#]*')) || '/'
        || regexp_extract(url, '^[^?#]*?://[^/?#]*/?([^?#]*)', 1)
    ELSE regexp_extract(url, '^[^?#]*')
END || coalesce(
    '?' || nullif(
        array_to_string(list_sort(regexp_extract_all(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '[^&]+')), '&'), ''
    ),
    ''
)
