WITH hol AS (SELECT DISTINCT d FROM calendar_dates WHERE kind = 'holiday' AND d IS NOT NULL),
days AS (SELECT CAST(x AS DATE) AS d FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(x)),
wd AS (
    SELECT d, CAST(date_trunc('month', d) AS DATE) AS month_start FROM days
    WHERE isodow(d) <= 5 AND d NOT IN (SELECT d FROM hol)
),
cal AS (
    SELECT d, month_start,
           CAST(row_number() OVER (PARTITION BY month_start ORDER BY d) AS INTEGER) AS wd_number,
           CAST(count(*) OVER (PARTITION BY month_start) AS INTEGER) AS month_working_days
    FROM wd
),
g AS (SELECT d AS wd_date FROM cal WHERE wd_number = 5)
SELECT g.wd_date, count(e.event_id) AS events,
       count(e.event_id) FILTER (WHERE e.denied) AS denied_events,
       count(DISTINCT e.account) AS distinct_accounts
FROM g LEFT JOIN file_events e ON CAST(e.ts AS DATE) = g.wd_date
GROUP BY g.wd_date
