WITH done AS (
  SELECT DISTINCT msr_no, work_code, true AS hit FROM roll_ledger
  WHERE work_code IS DISTINCT FROM 'work_code'),
named AS (
  SELECT msr_no, work_code,
         nullif(regexp_extract(CASE WHEN contains(muster_url, '?')
                                    THEN split_part(split_part(muster_url, '?', 2), '#', 1) END,
                               '(?:^|&)panchayat_name=([^&]+)', 1), '') AS raw
  FROM roll_links)
SELECT url_decode(replace(raw, '+', ' ')) AS panchayat_name,
       count(*) AS total,
       count(d.hit) AS scraped,
       count(*) - count(d.hit) AS pending,
       printf('%.1f', 100.0 * count(d.hit) / count(*)) AS pct_text
FROM named n LEFT JOIN done d
  ON n.msr_no IS NOT DISTINCT FROM d.msr_no AND n.work_code IS NOT DISTINCT FROM d.work_code
GROUP BY 1
