-- Attempts, failures and first successful fetches of both phases by local day (UTC+05:30).
WITH log AS (
    SELECT *, CASE WHEN contains(url, 'jcr.aspx') THEN 'cards' WHEN contains(url, 'musternew.aspx') THEN 'rolls' END AS phase,
           CAST(CAST(ts AS TIMESTAMP) + INTERVAL 330 MINUTE AS DATE) AS day
    FROM (SELECT DISTINCT * FROM fetch_attempts)
), days AS (
    SELECT phase, day, count(*) AS attempts,
           count(*) FILTER (WHERE status IN (500, 502, 503, 504, 408) OR (status IS NULL AND reason IS NOT NULL)) AS failed
    FROM log WHERE phase IS NOT NULL GROUP BY phase, day
), firsts AS (
    SELECT phase, url, min(day) AS day FROM log WHERE status = 200 GROUP BY phase, url
), counted AS (
    SELECT d.*, (SELECT count(*) FROM firsts f WHERE f.phase = d.phase AND f.day = d.day) AS fetched FROM days d
)
SELECT phase, day, attempts, failed, fetched,
       CAST(sum(fetched) OVER (PARTITION BY phase ORDER BY day) AS BIGINT) AS fetched_so_far
FROM counted
