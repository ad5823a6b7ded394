SELECT msr_no, work_code, job_card, min(url) AS url, count(*) AS n_links
FROM roll_links
GROUP BY msr_no, work_code, job_card
