WITH done AS (
  SELECT DISTINCT job_card_number FROM household_ledger
  WHERE job_card_number IS DISTINCT FROM 'job_card_number'),
t AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE d.job_card_number IS NULL) AS pending
  FROM card_frontier f LEFT JOIN done d ON f.job_card = d.job_card_number)
SELECT total, total - pending AS scraped, pending,
       CASE WHEN total > 0 THEN 100.0 * (total - pending) / total END::DOUBLE AS pct,
       pending = 0 AS complete,
       CASE WHEN pending = 0 THEN printf('All %d of the job cards have been scraped', total)
            ELSE printf('%d of %d job cards have been scraped (%.1f%%)', total - pending, total,
                        100.0 * (total - pending) / total) END AS message
FROM t
