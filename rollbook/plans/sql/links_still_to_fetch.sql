SELECT 'cards' AS phase, f.url
FROM card_frontier f
WHERE NOT EXISTS (
  SELECT 1 FROM household_ledger h
  WHERE h.job_card_number IS DISTINCT FROM 'job_card_number'
    AND h.job_card_number = f.job_card)
UNION ALL
SELECT 'rolls', l.muster_url
FROM roll_links l
WHERE NOT EXISTS (
  SELECT 1 FROM roll_ledger r
  WHERE r.work_code IS DISTINCT FROM 'work_code'
    AND r.msr_no IS NOT DISTINCT FROM l.msr_no
    AND r.work_code IS NOT DISTINCT FROM l.work_code)
