SELECT
    book_id,
    try_cast(regexp_extract(publish_date, '^[0-9]{4}') AS INT) AS pub_year,
    if(month_number BETWEEN 1 AND 12, month_number, NULL) AS pub_month,
    try_cast(regexp_extract(replace(pages, ',', ''), '[0-9]{1,9}') AS INT) AS page_count,
    try_cast(regexp_extract(replace(price, ',', ''), '[0-9]{1,9}(\.[0-9]{1,2})?') AS DECIMAL(11, 2)) AS price_amount,
    CASE
        WHEN price_amount IS NULL THEN NULL
        WHEN contains(price, 'NT$') THEN 'TWD'
        WHEN contains(price, 'USD') OR contains(price, '$') THEN 'USD'
        WHEN contains(price, '円') THEN 'JPY'
        ELSE 'CNY'
    END AS currency,
    score::DECIMAL(3, 1) AS score
FROM (
    SELECT *, try_cast(regexp_extract(publish_date, '^[0-9]{4}[-./年]([0-9]{1,2})', 1) AS INT) AS month_number
    FROM ${scored_books}
)
