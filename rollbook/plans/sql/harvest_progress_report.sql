WITH counts AS (
  SELECT code, count(DISTINCT job_card) AS n
  FROM (SELECT job_card,
               CASE WHEN contains(url, 'panchayat_code=')
                    THEN split_part(split_part(url, 'panchayat_code=', 2), '&', 1) END AS code
        FROM card_frontier)
  WHERE code IS NOT NULL GROUP BY code),
cov AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE coalesce(k.n, 0) = 0) AS pending
  FROM council_list c LEFT JOIN counts k ON c.panchayat_code = k.code
  WHERE c.district_name IS DISTINCT FROM 'district_name'),
done AS (
  SELECT DISTINCT job_card_number FROM household_ledger
  WHERE job_card_number IS DISTINCT FROM 'job_card_number'),
cards AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE d.job_card_number IS NULL) AS pending
  FROM card_frontier f LEFT JOIN done d ON f.job_card = d.job_card_number),
rdone AS (
  SELECT DISTINCT msr_no, work_code FROM roll_ledger WHERE work_code IS DISTINCT FROM 'work_code'),
rolls AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM rdone d
           WHERE d.msr_no IS NOT DISTINCT FROM l.msr_no AND d.work_code IS NOT DISTINCT FROM l.work_code)) AS pending
  FROM roll_links l)
SELECT 1 AS seq, 'councils' AS stage, total, total - pending AS scraped, pending,
       CASE WHEN total > 0 THEN 100.0 * (total - pending) / total END::DOUBLE AS pct, pending = 0 AS complete,
       CASE WHEN pending = 0 THEN 'List of job card urls was populated for all panchayats'
            ELSE printf('WARNING: list of job card urls doesn''t contain all the study panchayats. '
                        || '%d of %d panchayats have no job card urls; rerun phase one for them', pending, total)
       END AS message
FROM cov
UNION ALL
SELECT 2, 'cards', total, total - pending, pending,
       CASE WHEN total > 0 THEN 100.0 * (total - pending) / total END::DOUBLE, pending = 0,
       CASE WHEN pending = 0 THEN printf('All %d of the job cards have been scraped', total)
            ELSE printf('%d of %d job cards have been scraped (%.1f%%)', total - pending, total,
                        100.0 * (total - pending) / total) END
FROM cards
UNION ALL
SELECT 3, 'rolls', total, total - pending, pending,
       CASE WHEN total > 0 THEN 100.0 * (total - pending) / total END::DOUBLE, pending = 0,
       CASE WHEN pending = 0 THEN printf('All %d of the encountered muster roll urls have been scraped', total)
            ELSE printf('%d of %d encountered muster roll urls have been scraped (%.1f%%)', total - pending, total,
                        100.0 * (total - pending) / total) END
FROM rolls
