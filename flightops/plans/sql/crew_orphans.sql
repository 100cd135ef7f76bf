SELECT * FROM (
  SELECT row_id,
         flight_code IS NOT NULL AND flight_code NOT IN (SELECT flight_code FROM flights) AS missing_flight,
         employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees) AS missing_employee
  FROM crew_requests)
WHERE missing_flight OR missing_employee
