SELECT panchayat_code, job_card_number, person_id, applicant_name, count(*) AS n_copies
FROM household_ledger
WHERE job_card_number IS DISTINCT FROM 'job_card_number'
GROUP BY panchayat_code, job_card_number, head_of_hh_name, father_husband_name, sc_st_category, reg_date, address, village_name, panchayat_name, block_name, district_name, bpl_status, family_id, person_id, applicant_name, applicant_gender, applicant_age, bank_po_name
