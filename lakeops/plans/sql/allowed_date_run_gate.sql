SELECT CAST(x AS DATE) AS d,
       CAST(x AS DATE) IN (SELECT d FROM calendar_dates WHERE kind = 'run' AND d IS NOT NULL) AS runs
FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(x)
