SELECT r.row_id, r.flight_code, r.employee_id,
       (SELECT min(o.row_id) FROM crew_requests o WHERE o.flight_code = r.flight_code
        AND o.employee_id = r.employee_id) AS first_row_id
FROM crew_requests r
WHERE EXISTS (SELECT 1 FROM crew_requests o WHERE o.flight_code = r.flight_code AND o.employee_id = r.employee_id
              AND o.row_id < r.row_id)
