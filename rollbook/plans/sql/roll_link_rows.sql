SELECT job_card, url, msr_no, muster_url, work_code FROM roll_links
