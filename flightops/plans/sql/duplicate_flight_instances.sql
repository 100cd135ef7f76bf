SELECT f.flight_code, f.flight_number, f.flight_date,
       count(*) OVER (PARTITION BY f.flight_number, f.flight_date) AS copies,
       min(f.flight_code) OVER (PARTITION BY f.flight_number, f.flight_date) AS first_flight_code
FROM flights f
WHERE f.flight_number IS NOT NULL AND f.flight_date IS NOT NULL
QUALIFY copies > 1
