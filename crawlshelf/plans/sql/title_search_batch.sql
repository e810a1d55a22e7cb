SELECT term_id, book_id, title
FROM search_terms, book_catalogue
WHERE keyword <> '' AND try(regexp_matches(title, if(is_literal, regexp_escape(keyword), keyword), 'i'))
