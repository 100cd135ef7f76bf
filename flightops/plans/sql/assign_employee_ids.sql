SELECT row_id, (SELECT coalesce(max(employee_id), 0) FROM employees) + row_number() OVER (ORDER BY row_id) AS employee_id
FROM new_employees
