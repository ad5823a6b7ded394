SELECT msr_no, work_code, panchayat_name, job_card_number, worker_name, present, count(*) AS n_copies
FROM roll_ledger
WHERE work_code IS DISTINCT FROM 'work_code'
GROUP BY panchayat_name, job_card_number, worker_name, sc_st_category, village_name, present, days_worked, average_daily_wage, dues, travel_food_expenses, tool_payments, total_cash_payments, bank_po_name, po_code_branch_name, po_address_branch_code, wagelist_no, status, signature, ac_credited_date, msr_no, work_start_date, work_end_date, work_approval_date, work_code, work_name
