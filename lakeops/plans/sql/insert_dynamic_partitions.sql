SELECT id, name, age, salary, created_date, year, month FROM payroll
