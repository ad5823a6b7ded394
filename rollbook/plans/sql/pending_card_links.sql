SELECT f.job_card, f.url
FROM card_frontier f
WHERE NOT EXISTS (
  SELECT 1 FROM household_ledger h
  WHERE h.job_card_number IS DISTINCT FROM 'job_card_number'
    AND h.job_card_number = f.job_card)
