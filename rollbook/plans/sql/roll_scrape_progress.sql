WITH done AS (
  SELECT DISTINCT msr_no, work_code FROM roll_ledger
  WHERE work_code IS DISTINCT FROM 'work_code'),
t AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM done d
           WHERE d.msr_no IS NOT DISTINCT FROM l.msr_no AND d.work_code IS NOT DISTINCT FROM l.work_code)) AS pending
  FROM roll_links l)
SELECT total, total - pending AS scraped, pending,
       CASE WHEN total > 0 THEN 100.0 * (total - pending) / total END::DOUBLE AS pct,
       pending = 0 AS complete,
       CASE WHEN pending = 0 THEN printf('All %d of the encountered muster roll urls have been scraped', total)
            ELSE printf('%d of %d encountered muster roll urls have been scraped (%.1f%%)', total - pending, total,
                        100.0 * (total - pending) / total) END AS message
FROM t
