SELECT job_card,
       'http://registry.example.org/netreg/state_html/jcr.aspx?reg_no=' || job_card
       || '&panchayat_code=' || code || '&fin_year=2016-2017' AS card_url
FROM (SELECT job_card,
             CASE WHEN contains(url, 'panchayat_code=')
                  THEN split_part(split_part(url, 'panchayat_code=', 2), '&', 1) END AS code
      FROM card_frontier)
WHERE job_card IS NOT NULL AND code IS NOT NULL
