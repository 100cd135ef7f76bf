WITH m AS (
  SELECT r.request_id, count(f.flight_code) AS matches, min(f.flight_code) AS code, min(f.aircraft_id) AS aircraft
  FROM seat_requests r
  LEFT JOIN flights f ON f.flight_number = r.flight_number AND f.flight_date = r.flight_date
  GROUP BY r.request_id)
SELECT request_id,
       CASE WHEN matches = 1 THEN code END AS flight_code,
       CASE WHEN matches = 1 THEN aircraft END AS aircraft_id,
       matches,
       CASE WHEN matches = 0 THEN 'unknown_flight' WHEN matches > 1 THEN 'ambiguous_flight' END AS reason
FROM m
