WITH acc AS (
  SELECT r.row_id, r.flight_code, r.employee_id FROM crew_requests r
  WHERE r.flight_code IN (SELECT flight_code FROM flights)
    AND r.employee_id IN (SELECT employee_id FROM employees)
    AND r.row_id = (SELECT min(o.row_id) FROM crew_requests o
                    WHERE o.flight_code = r.flight_code AND o.employee_id = r.employee_id))
SELECT a.flight_code,
       count(*) FILTER (WHERE lower(trim(e.position)) = 'captain') AS captains,
       count(*) FILTER (WHERE lower(trim(e.position)) = 'first officer') AS first_officers,
       count(*) FILTER (WHERE lower(trim(e.position)) = 'cabin crew') AS cabin_crew,
       count(*) FILTER (WHERE e.position IS NULL
                        OR lower(trim(e.position)) NOT IN ('captain', 'first officer', 'cabin crew')) AS others,
       count(*) AS crew_size
FROM acc a JOIN employees e USING (employee_id) GROUP BY a.flight_code
