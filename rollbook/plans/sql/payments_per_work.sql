-- Per public work: rolls, job cards, days, cash and the median wait between the end of the work and the credit.
WITH rows AS (
    SELECT DISTINCT * FROM roll_ledger WHERE work_code IS DISTINCT FROM 'work_code'
), stripped AS (
    SELECT *, regexp_replace(work_start_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS start_text,
           regexp_replace(work_end_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS end_text,
           regexp_replace(ac_credited_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS credit_text,
           regexp_replace(signature, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS signature_text,
           regexp_replace(days_worked, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS days_text,
           regexp_replace(average_daily_wage, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS wage_text,
           regexp_replace(total_cash_payments, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS cash_text
    FROM rows
    WHERE NOT regexp_full_match(concat(
        job_card_number, worker_name, sc_st_category, village_name, present, days_worked, average_daily_wage, dues,
        travel_food_expenses, tool_payments, total_cash_payments, bank_po_name, po_code_branch_name, po_address_branch_code,
        wagelist_no, status, signature, ac_credited_date), '[\s\p{Z}]*')
), payments AS (
    SELECT panchayat_name, worker_name AS job_card, job_card_number AS worker, msr_no, work_code,
           (CASE WHEN regexp_full_match(start_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(start_text, '%d/%m/%Y') AS DATE) END) AS work_start,
           (CASE WHEN regexp_full_match(end_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(end_text, '%d/%m/%Y') AS DATE) END) AS work_end,
           (CASE WHEN regexp_full_match(days_text, '[0-9]{1,18}(\.[0-9]{1,2})?') THEN CAST(days_text AS DECIMAL(20, 2)) END) AS days_worked,
           (CASE WHEN regexp_full_match(wage_text, '[0-9]{1,18}(\.[0-9]{1,2})?') THEN CAST(wage_text AS DECIMAL(20, 2)) END) AS daily_wage,
           (CASE WHEN regexp_full_match(cash_text, '[0-9]{1,18}(\.[0-9]{1,2})?') THEN CAST(cash_text AS DECIMAL(20, 2)) END) AS total_cash,
           status,
           coalesce((CASE WHEN regexp_full_match(credit_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(credit_text, '%d/%m/%Y') AS DATE) END),
                    (CASE WHEN regexp_full_match(signature_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(signature_text, '%d/%m/%Y') AS DATE) END)) AS credited_on
    FROM stripped
)
SELECT work_code, count(DISTINCT msr_no) AS n_rolls, count(DISTINCT nullif(job_card, '')) AS n_cards,
       CAST(coalesce(sum(days_worked), 0) AS DECIMAL(38, 2)) AS days_worked,
       CAST(coalesce(sum(total_cash), 0) AS DECIMAL(38, 2)) AS total_cash,
       min(work_start) AS first_day, max(work_end) AS last_day, count(credited_on) AS n_credited,
       median(credited_on - work_end) AS median_wait_days
FROM payments GROUP BY work_code
