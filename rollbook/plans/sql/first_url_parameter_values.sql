WITH p AS (
  SELECT DISTINCT page_id,
         CASE WHEN contains(url, '?') THEN split_part(split_part(url, '?', 2), '#', 1) END AS q
  FROM fetched_pages)
SELECT page_id, 'panchayat_code' AS name,
       url_decode(replace(nullif(regexp_extract(q, '(?:^|&)panchayat_code=([^&]+)', 1), ''), '+', ' ')) AS value
FROM p
UNION ALL
SELECT page_id, 'reg_no' AS name,
       url_decode(replace(nullif(regexp_extract(q, '(?:^|&)reg_no=([^&]+)', 1), ''), '+', ' ')) AS value
FROM p
UNION ALL
SELECT page_id, 'msrno' AS name,
       url_decode(replace(nullif(regexp_extract(q, '(?:^|&)msrno=([^&]+)', 1), ''), '+', ' ')) AS value
FROM p
UNION ALL
SELECT page_id, 'workcode' AS name,
       url_decode(replace(nullif(regexp_extract(q, '(?:^|&)workcode=([^&]+)', 1), ''), '+', ' ')) AS value
FROM p
UNION ALL
SELECT page_id, 'panchayat_name' AS name,
       url_decode(replace(nullif(regexp_extract(q, '(?:^|&)panchayat_name=([^&]+)', 1), ''), '+', ' ')) AS value
FROM p
