WITH acc AS (
  SELECT r.row_id, r.flight_code, r.employee_id FROM crew_requests r
  WHERE r.flight_code IN (SELECT flight_code FROM flights)
    AND r.employee_id IN (SELECT employee_id FROM employees)
    AND r.row_id = (SELECT min(o.row_id) FROM crew_requests o
                    WHERE o.flight_code = r.flight_code AND o.employee_id = r.employee_id))
SELECT e.employee_id, count(DISTINCT f.flight_code) AS flights, min(f.flight_date) AS first_date,
       max(f.flight_date) AS last_date
FROM employees e LEFT JOIN acc a ON a.employee_id = e.employee_id LEFT JOIN flights f ON f.flight_code = a.flight_code
GROUP BY e.employee_id
