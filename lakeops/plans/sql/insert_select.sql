SELECT id, name, age, salary, created_date, year, month FROM payroll WHERE month = 1
UNION ALL
SELECT id, name, age, salary, created_date, year, month FROM payroll WHERE age > 30
