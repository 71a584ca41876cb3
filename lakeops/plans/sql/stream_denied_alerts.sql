WITH de AS (SELECT DISTINCT * FROM file_events),
w AS (
    SELECT account, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
           count(*) FILTER (WHERE denied) AS denied, count(*) AS total
    FROM de GROUP BY account, window_start
)
SELECT account, window_start, window_start + INTERVAL 10 MINUTE AS window_end, denied, total FROM w WHERE denied > 0
