SELECT id, name, age, salary, created_date, year, month FROM payroll WHERE age IS NULL OR age >= 25
