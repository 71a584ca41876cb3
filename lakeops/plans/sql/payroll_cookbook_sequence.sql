SELECT id, name, age, CASE WHEN age > 30 THEN salary * 1.1 ELSE salary END AS salary, created_date, year, month FROM payroll WHERE age IS NULL OR age >= 25
