WITH done AS (
  SELECT DISTINCT job_card_number FROM household_ledger
  WHERE job_card_number IS DISTINCT FROM 'job_card_number'),
coded AS (
  SELECT job_card,
         CASE WHEN contains(url, 'panchayat_code=')
              THEN split_part(split_part(url, 'panchayat_code=', 2), '&', 1) END AS code
  FROM card_frontier)
SELECT code AS panchayat_code, count(*) AS total,
       count(d.job_card_number) AS scraped,
       printf('%.1f', 100.0 * count(d.job_card_number) / count(*)) AS pct_text
FROM coded c LEFT JOIN done d ON c.job_card = d.job_card_number
WHERE code IS NOT NULL
GROUP BY code
