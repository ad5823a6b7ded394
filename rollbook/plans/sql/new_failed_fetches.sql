WITH a AS (
  SELECT *, (status IN (500, 502, 503, 504, 408) OR (status IS NULL AND reason IS NOT NULL)) AS failed
  FROM fetch_attempts),
t AS (
  SELECT url,
         (max({'attempt': attempt, 'ts': ts, 'reason': reason}) FILTER (WHERE failed)).reason AS last_reason,
         bool_or(coalesce(status = 200, false)) AS ok,
         bool_or(coalesce(dont_retry, false)) AS exempt,
         count(DISTINCT attempt) FILTER (WHERE failed) AS failures
  FROM a GROUP BY url)
SELECT url, coalesce(last_reason, '') AS reason
FROM t
WHERE NOT ok AND (exempt OR failures > 20)
  AND url NOT IN (SELECT url FROM failed_fetches)
