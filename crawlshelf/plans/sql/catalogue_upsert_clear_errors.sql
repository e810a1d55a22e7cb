WITH last_records AS (
    SELECT book_id, NOT list_contains(arg_max(present, step), 'error_info') AS succeeded
    FROM ${changes} GROUP BY book_id
)
SELECT
    book_id, title, rating_score, crawl_time,
    if(succeeded, NULL, merged.error_info) AS error_info,
    coalesce(succeeded, false) AND merged.error_info IS NOT NULL AS cleared
FROM ${catalogue_upsert} AS merged LEFT JOIN last_records USING (book_id)
