WITH c AS (
  SELECT r.row_id,
         CASE WHEN r.flight_code IS NULL OR r.employee_id IS NULL THEN 'null_value'
              WHEN NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_code = r.flight_code) THEN 'unknown_flight'
              WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = r.employee_id) THEN 'unknown_employee'
              WHEN EXISTS (SELECT 1 FROM crew_requests o WHERE o.flight_code = r.flight_code
                           AND o.employee_id = r.employee_id AND o.row_id < r.row_id) THEN 'duplicate_key'
         END AS reject_reason
  FROM crew_requests r)
SELECT row_id, CASE WHEN reject_reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reject_reason,
       CASE WHEN reject_reason IS NULL THEN row_number() OVER (PARTITION BY reject_reason IS NULL ORDER BY row_id)
       END AS flight_crew_id
FROM c
