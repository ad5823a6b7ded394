SELECT panchayat_code, job_card_number, person_id, applicant_name
FROM household_ledger
WHERE job_card_number IS DISTINCT FROM 'job_card_number'
