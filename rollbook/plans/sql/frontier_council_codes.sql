SELECT job_card, url,
       CASE WHEN contains(url, 'panchayat_code=')
            THEN split_part(split_part(url, 'panchayat_code=', 2), '&', 1) END AS panchayat_code
FROM card_frontier
