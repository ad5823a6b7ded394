WITH a AS (
  SELECT *, (status IN (500, 502, 503, 504, 408) OR (status IS NULL AND reason IS NOT NULL)) AS failed
  FROM fetch_attempts)
SELECT url,
       count(DISTINCT attempt) AS attempts,
       count(DISTINCT attempt) FILTER (WHERE failed) AS failures,
       (max({'attempt': attempt, 'ts': ts, 'reason': reason}) FILTER (WHERE failed)).reason AS last_reason,
       CASE WHEN bool_or(coalesce(status = 200, false)) THEN 'ok'
            WHEN bool_or(coalesce(dont_retry, false))
                 OR count(DISTINCT attempt) FILTER (WHERE failed) > 20 THEN 'gave_up'
            ELSE 'retry' END AS decision
FROM a
GROUP BY url
