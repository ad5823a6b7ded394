SELECT l.msr_no, l.muster_url, l.work_code
FROM roll_links l
WHERE NOT EXISTS (
  SELECT 1 FROM roll_ledger r
  WHERE r.work_code IS DISTINCT FROM 'work_code'
    AND r.msr_no IS NOT DISTINCT FROM l.msr_no
    AND r.work_code IS NOT DISTINCT FROM l.work_code)
