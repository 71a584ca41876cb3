SELECT id, name, CAST(age AS BIGINT) AS age, salary, created_date, year, month FROM payroll
