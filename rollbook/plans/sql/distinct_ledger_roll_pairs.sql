SELECT DISTINCT msr_no, work_code FROM roll_ledger
WHERE work_code IS DISTINCT FROM 'work_code'
