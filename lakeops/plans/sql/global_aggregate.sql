SELECT count(*) AS n_rows, count(age) AS n_age, avg(age) AS avg_age,
       sum(salary) AS salary_sum, avg(salary) AS salary_avg, min(salary) AS salary_min, max(salary) AS salary_max
FROM payroll
