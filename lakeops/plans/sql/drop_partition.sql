SELECT id, name, age, salary, created_date, year, month FROM payroll WHERE NOT (year = 2024 AND month = 3)
