SELECT id, name, age, salary AS base_salary, created_date, year, month FROM payroll
