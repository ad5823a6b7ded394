SELECT url,
       arg_max(page_id, (fetched_at, page_id)) AS page_id,
       max(fetched_at) AS fetched_at,
       count(DISTINCT page_id) AS n_fetches
FROM fetched_pages
GROUP BY url
