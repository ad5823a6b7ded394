-- Days on which more workers were present for a job card than the household ledger lists persons for it.
WITH rows AS (
    SELECT DISTINCT * FROM roll_ledger WHERE work_code IS DISTINCT FROM 'work_code'
), places AS (
    SELECT DISTINCT * FROM (
        SELECT md5(CAST(r AS VARCHAR)) AS row_key, worker_name AS job_card, msr_no, work_code,
               regexp_replace(work_start_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS start_text,
               try_cast(nullif(regexp_extract(unnest(string_split(present, ';')), '^[\s\p{Z}]*([0-9]{1,3})[\s\p{Z}]*$', 1), '') AS INTEGER) AS place
        FROM rows r)
), attended AS (
    SELECT job_card, msr_no, work_code, CAST(try_strptime(start_text, '%d/%m/%Y') AS DATE) + (place - 1) AS day
    FROM places WHERE place >= 1 AND regexp_full_match(start_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
), persons AS (
    SELECT job_card_number AS job_card, count(DISTINCT person_id) AS n_persons FROM household_ledger
    WHERE job_card_number <> 'job_card_number' GROUP BY job_card_number
), booked AS (
    SELECT job_card, day, count(*) AS attendances, count(DISTINCT (msr_no, work_code)) AS n_rolls
    FROM attended WHERE day IS NOT NULL GROUP BY job_card, day
)
SELECT job_card, day, attendances, n_persons, n_rolls FROM booked JOIN persons USING (job_card) WHERE attendances > n_persons
