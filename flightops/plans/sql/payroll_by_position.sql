SELECT position, count(*) AS headcount, sum(salary)::BIGINT AS salary_total, avg(salary) AS salary_avg,
       min(salary) AS salary_min, max(salary) AS salary_max
FROM employees GROUP BY position
