WITH counts AS (
  SELECT code, count(DISTINCT job_card) AS n
  FROM (SELECT job_card,
               CASE WHEN contains(url, 'panchayat_code=')
                    THEN split_part(split_part(url, 'panchayat_code=', 2), '&', 1) END AS code
        FROM card_frontier)
  WHERE code IS NOT NULL
  GROUP BY code)
SELECT c.panchayat_code, coalesce(k.n, 0) AS n_cards
FROM council_list c LEFT JOIN counts k ON c.panchayat_code = k.code
WHERE c.district_name IS DISTINCT FROM 'district_name'
