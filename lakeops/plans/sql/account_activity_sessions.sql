WITH e AS (SELECT DISTINCT event_id, account, ts, denied FROM file_events),
g AS (
    SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY account ORDER BY ts) IS NULL
                     OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY account ORDER BY ts)) > 1800000000
                   THEN 1 ELSE 0 END AS is_new
    FROM e
),
s AS (
    SELECT *, sum(is_new) OVER (PARTITION BY account ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM g
)
SELECT account, session_no, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE denied) AS denied
FROM s GROUP BY account, session_no
