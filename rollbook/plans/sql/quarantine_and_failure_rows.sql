SELECT 'bad_roll_links' AS source, url, CAST(NULL AS VARCHAR) AS reason FROM bad_roll_links
UNION ALL
SELECT 'failed_fetches' AS source, url, reason FROM failed_fetches
