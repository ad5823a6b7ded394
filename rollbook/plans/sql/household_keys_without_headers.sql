SELECT panchayat_code, job_card_number
FROM household_ledger
WHERE job_card_number IS DISTINCT FROM 'job_card_number'
