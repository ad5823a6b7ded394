-- per roll pair, the log line written first and how many lines named the pair
WITH lines AS (SELECT DISTINCT * FROM roll_link_log),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY msr_no, work_code ORDER BY written_at, link_id) AS nth,
         count(DISTINCT link_id) OVER (PARTITION BY msr_no, work_code) AS n_seen
  FROM lines
)
SELECT msr_no, work_code, muster_url, job_card, n_seen FROM ranked WHERE nth = 1
