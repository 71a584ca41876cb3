WITH hol AS (SELECT DISTINCT d FROM calendar_dates WHERE kind = 'holiday' AND d IS NOT NULL),
days AS (SELECT CAST(x AS DATE) AS d FROM generate_series(DATE '2023-03-01', DATE '2025-12-31', INTERVAL 1 DAY) t(x)),
wd AS (
    SELECT d, CAST(date_trunc('month', d) AS DATE) AS month_start FROM days
    WHERE isodow(d) <= 5 AND d NOT IN (SELECT d FROM hol)
),
cal AS (
    SELECT d, month_start,
           CAST(row_number() OVER (PARTITION BY month_start ORDER BY d) AS INTEGER) AS wd_number,
           CAST(count(*) OVER (PARTITION BY month_start) AS INTEGER) AS month_working_days
    FROM wd
)
SELECT * FROM cal WHERE d BETWEEN DATE '2023-03-15' AND DATE '2025-12-31'
