WITH one AS (SELECT page_id, any_value(html) AS html FROM fetched_pages GROUP BY page_id),
tags AS (SELECT page_id, lower(unnest(regexp_extract_all(html, '<([A-Za-z][A-Za-z0-9]*)[\s/>]', 1))) AS tag FROM one)
SELECT page_id, tag, count(*) AS n FROM tags GROUP BY page_id, tag
