SELECT msr_no, work_code, panchayat_name, present
FROM roll_ledger
WHERE work_code IS DISTINCT FROM 'work_code'
