SELECT a.account, a.session_id AS session_a, b.session_id AS session_b,
       a.user_name AS user_a, b.user_name AS user_b,
       CAST(abs(date_diff('second', a.ts, b.ts)) AS BIGINT) AS gap_seconds
FROM sessions a JOIN sessions b
  ON a.account = b.account AND a.session_id < b.session_id
WHERE a.user_name IS NOT NULL AND b.user_name IS NOT NULL AND a.user_name <> b.user_name
  AND abs(epoch_us(b.ts) - epoch_us(a.ts)) <= 3600000000
