SELECT code AS panchayat_code, count(DISTINCT job_card) AS n_cards
FROM (SELECT job_card,
             CASE WHEN contains(url, 'panchayat_code=')
                  THEN split_part(split_part(url, 'panchayat_code=', 2), '&', 1) END AS code
      FROM card_frontier)
WHERE code IS NOT NULL
GROUP BY code
