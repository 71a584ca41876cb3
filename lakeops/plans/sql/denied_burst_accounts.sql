WITH de AS (SELECT DISTINCT * FROM file_events),
w AS (
    SELECT account, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
           count(*) FILTER (WHERE denied) AS denied, count(*) AS total
    FROM de GROUP BY account, window_start
),
m AS (SELECT account, quantile_cont(denied, 0.5) AS account_median FROM w GROUP BY account)
SELECT w.account, w.window_start, w.denied, w.total, m.account_median
FROM w JOIN m ON m.account = w.account
WHERE w.denied >= 2 AND w.denied >= 3.0 * m.account_median
