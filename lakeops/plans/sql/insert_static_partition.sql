SELECT id, name, age, salary, created_date, 2025 AS year, 1 AS month FROM payroll WHERE month = 12
