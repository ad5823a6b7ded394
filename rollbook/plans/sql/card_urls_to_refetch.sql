WITH done AS (
  SELECT job_card_number FROM household_ledger WHERE job_card_number IS DISTINCT FROM 'job_card_number'),
pend AS (
  SELECT regexp_replace(replace(url, '%20', ' '), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS url
  FROM card_frontier f
  WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.job_card_number = f.job_card)),
att AS (
  SELECT regexp_replace(replace(url, '%20', ' '), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS url, attempt, status, reason, dont_retry,
         (status IN (500, 502, 503, 504, 408) OR (status IS NULL AND reason IS NOT NULL)) AS failed
  FROM fetch_attempts),
gave_up AS (
  SELECT url FROM att GROUP BY url
  HAVING NOT bool_or(coalesce(status = 200, false))
     AND (bool_or(coalesce(dont_retry, false)) OR count(DISTINCT attempt) FILTER (WHERE failed) > 20)),
ok AS (SELECT url FROM att WHERE status = 200)
SELECT DISTINCT url FROM pend
WHERE url IS NOT NULL
  AND url NOT IN (SELECT url FROM gave_up)
  AND url NOT IN (SELECT url FROM ok)
