-- persons, rolls, days and cash per job card; only plain numbers with up to two decimals count
WITH cards AS (
  SELECT job_card_number, count(DISTINCT person_id) AS n_persons
  FROM household_ledger WHERE job_card_number IS DISTINCT FROM 'job_card_number' GROUP BY 1
),
rolls AS (
  SELECT DISTINCT * FROM roll_ledger WHERE work_code IS DISTINCT FROM 'work_code'
),
amounts AS (
  SELECT worker_name, msr_no, work_code, trim(days_worked, ' ' || chr(9) || chr(10) || chr(160)) AS d, trim(total_cash_payments, ' ' || chr(9) || chr(10) || chr(160)) AS c
  FROM rolls
),
work AS (
  SELECT worker_name, count(DISTINCT (msr_no, coalesce(work_code, '<none>'))) AS n_rolls,
         sum(CASE WHEN regexp_full_match(d, '[0-9]+([.][0-9]{1,2})?') THEN d::DECIMAL(20,2) END) AS days_worked,
         sum(CASE WHEN regexp_full_match(c, '[0-9]+([.][0-9]{1,2})?') THEN c::DECIMAL(20,2) END) AS total_cash
  FROM amounts GROUP BY 1
)
SELECT job_card_number, n_persons, coalesce(n_rolls, 0) AS n_rolls,
       coalesce(days_worked, 0)::DECIMAL(38,2) AS days_worked, coalesce(total_cash, 0)::DECIMAL(38,2) AS total_cash
FROM cards LEFT JOIN work ON worker_name = job_card_number
