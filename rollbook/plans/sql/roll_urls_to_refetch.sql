WITH done AS (
  SELECT msr_no, work_code FROM roll_ledger WHERE work_code IS DISTINCT FROM 'work_code'),
pend AS (
  SELECT l.muster_url FROM roll_links l
  WHERE l.muster_url IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM done d WHERE d.msr_no IS NOT DISTINCT FROM l.msr_no AND d.work_code IS NOT DISTINCT FROM l.work_code)),
blocked AS (
  SELECT regexp_replace(replace(url, '%20', ' '), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS norm FROM bad_roll_links
  UNION ALL
  SELECT regexp_replace(replace(url, '%20', ' '), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') FROM failed_fetches)
SELECT DISTINCT muster_url FROM pend
WHERE regexp_replace(replace(muster_url, '%20', ' '), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') NOT IN (SELECT norm FROM blocked WHERE norm IS NOT NULL)
