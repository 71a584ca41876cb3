SELECT id, name, age, salary, created_date, year, month, CAST(NULL AS VARCHAR) AS department, CAST(NULL AS DOUBLE) AS bonus FROM payroll
